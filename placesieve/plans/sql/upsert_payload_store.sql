SELECT id, file_name, fetched_at, full_text, retweet_count, favorite_count, first_fetched_at
FROM {{latest_payloads}}
JOIN (SELECT id, min(fetched_at) AS first_fetched_at FROM payloads GROUP BY id) USING (id)
