WITH matching AS MATERIALIZED {{matching_posts}}
SELECT
    p.*, y.fetched_at, y.created_at AS created_at_y, y.user_id AS user_id_y, y.full_text, y.lang,
    {{cleaned_text}} AS cleaned
FROM matching AS p
LEFT JOIN payloads AS y ON y.id = p.tweet_id AND y.file_name = p.file_name
