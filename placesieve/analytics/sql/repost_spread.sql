SELECT
    y.retweeted_status_id AS original_id,
    count(*) AS reposts,
    count(DISTINCT y.user_id) AS authors,
    count(DISTINCT p.user_location.country_code) AS countries,
    count(*) FILTER (p.user_location.country_code = 'in') AS local_reposts,
    min(y.created_at) AS first_repost_at,
    max(y.created_at) AS last_repost_at,
    (y.retweeted_status_id IN (SELECT id FROM payloads))::INT AS original_fetched
FROM {{latest_payloads}} AS y
LEFT JOIN {{distinct_posts}} AS p ON p.tweet_id = y.id
WHERE y.retweeted_status_id IS NOT NULL
GROUP BY y.retweeted_status_id
