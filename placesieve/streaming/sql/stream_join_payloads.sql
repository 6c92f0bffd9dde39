SELECT
    p.file_name, p.tweet_id, p.created_at, y.fetched_at, y.full_text,
    if(y.id IS NULL, 'overdue', 'fetched') AS status
FROM {{matching_posts}} AS p
LEFT JOIN payloads AS y
    ON y.id = p.tweet_id
    AND y.file_name = p.file_name
    AND y.fetched_at BETWEEN p.created_at AND p.created_at + INTERVAL 72 HOURS
WHERE p.created_at IS NOT NULL
