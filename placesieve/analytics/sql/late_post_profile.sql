WITH firsts AS (
    SELECT created_at::DATE AS created_day, {{batch_day}} AS day
    FROM posts
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY day, seq) = 1
),
lags AS (
    SELECT created_day, (day - created_day)::INT AS lag_days, cume_dist() OVER by_lag AS arrived_share
    FROM firsts
    WHERE created_day IS NOT NULL
    WINDOW by_lag AS (PARTITION BY created_day ORDER BY day)
)
SELECT created_day, lag_days, count(*) AS post_count, arrived_share FROM lags GROUP BY ALL
