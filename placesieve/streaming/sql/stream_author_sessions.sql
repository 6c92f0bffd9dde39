WITH pauses AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
    FROM {{distinct_posts}}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM pauses
)
SELECT
    user_id,
    min(created_at) AS session_start,
    max(created_at) AS session_end,
    count(*) AS post_count,
    sum(is_tweet_locations_inc_india)::BIGINT AS matching_posts
FROM numbered
GROUP BY user_id, session_no
