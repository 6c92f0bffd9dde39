WITH numbered AS (
    SELECT
        user_id, created_at, user_location.country_code AS code,
        row_number() OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS step,
        row_number() OVER (PARTITION BY user_id, code ORDER BY created_at, tweet_id) AS step_in_country
    FROM {{distinct_posts}}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND code IS NOT NULL
)
SELECT
    user_id,
    row_number() OVER in_order::INT AS period_no,
    code AS country_code,
    min(created_at) AS valid_from,
    lead(min(created_at)) OVER in_order AS valid_to,
    count(*) AS post_count
FROM numbered
GROUP BY user_id, code, step - step_in_country
WINDOW in_order AS (PARTITION BY user_id ORDER BY min(step))
