SELECT p.file_name, p.tweet_id, p.user_id AS user_id_x, y.user_id AS user_id_y, y.fetched_at, y.full_text
FROM {{matching_posts}} AS p
LEFT JOIN payloads AS y ON y.id = p.tweet_id
