WITH audiences AS (
    SELECT
        date_trunc('month', created_at)::DATE AS month_start,
        user_location.country_code AS country,
        count(*) AS total
    FROM {{distinct_posts}}
    GROUP BY ALL
)
SELECT
    month_start, author_country, code AS mentioned_country,
    count(*) AS post_count,
    count(DISTINCT user_id) AS authors,
    count(*) / total AS share
FROM {{country_mentions}}
JOIN audiences ON country = author_country AND month_start = date_trunc('month', created_at)
GROUP BY month_start, author_country, code, total
