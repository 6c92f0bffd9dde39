WITH authors AS (
    SELECT
        user_id,
        count(*) AS post_count,
        count(DISTINCT created_at::DATE) AS active_days,
        coalesce(list_max(map_values(histogram(created_at::DATE))), 0)::BIGINT AS busiest_day_posts
    FROM {{distinct_posts}}
    WHERE is_tweet_locations_inc_india = 1 AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    *,
    row_number() OVER ranking AS author_rank,
    sum(post_count) OVER ranking / sum(post_count) OVER () AS cumulative_share
FROM authors
WINDOW ranking AS (ORDER BY post_count DESC, user_id)
