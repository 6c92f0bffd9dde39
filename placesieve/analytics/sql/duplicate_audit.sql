WITH per_id AS (
    SELECT
        file_name, tweet_id,
        count(*) AS copies,
        count(DISTINCT (user_location.country_code, coalesce(codes, []))) AS versions,
        first(is_tweet_locations_inc_india ORDER BY seq) = 0 AND max(is_tweet_locations_inc_india) = 1 AS lost
    FROM {{flagged_rows}}
    GROUP BY file_name, tweet_id
)
SELECT
    file_name,
    sum(copies)::BIGINT AS post_rows,
    count(*) AS distinct_ids,
    count(*) FILTER (copies > 1) AS repeated_ids,
    count(*) FILTER (versions > 1) AS conflicting_ids,
    count(*) FILTER (lost) AS lost_matches,
    count(*) FILTER (first_batch < file_name) AS seen_earlier
FROM per_id
JOIN (SELECT tweet_id, min(file_name) AS first_batch FROM posts GROUP BY tweet_id) USING (tweet_id)
GROUP BY file_name
