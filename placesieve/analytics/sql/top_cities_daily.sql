WITH counts AS (
    SELECT
        file_name, l.state, l.city,
        count(DISTINCT tweet_id) AS post_count,
        count(DISTINCT tweet_id) FILTER (is_user_india_based = 1) AS local_posts
    FROM (SELECT *, unnest(tweet_locations) AS l FROM {{kept_posts}})
    WHERE l.country_code = 'in' AND l.city <> ''
    GROUP BY ALL
)
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY post_count DESC, city, state NULLS LAST)::INT AS city_rank,
    state, city, post_count, local_posts
FROM counts
QUALIFY city_rank <= 10
