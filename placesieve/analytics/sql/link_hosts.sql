WITH links AS (
    SELECT id, user_id, created_at, unnest(regexp_extract_all(full_text, {{url_pattern}})) AS link
    FROM {{latest_payloads}}
)
SELECT
    translate(link, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace('^https?://', '')
        .regexp_extract('^[a-z0-9.-]*')
        .regexp_replace('^www\.', '')
        .rtrim('.') AS host,
    count(*) AS links,
    count(DISTINCT id) AS post_count,
    count(DISTINCT user_id) AS authors,
    min(created_at) AS first_seen
FROM links
WHERE host <> ''
GROUP BY host
