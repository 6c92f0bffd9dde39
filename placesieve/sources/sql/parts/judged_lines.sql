-- Every line of both feeds that isn't blank, with its JSON object and the reason it is bad, if it is.
WITH feeds AS (
    SELECT 'posts' AS feed, '$.tweet_id' AS id_path, * FROM post_lines
    UNION ALL SELECT 'payloads', '$.id', * FROM payload_lines
),
objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS object
    FROM feeds
    WHERE NOT regexp_full_match(raw_line, '[ \t]*')
)
SELECT
    *,
    try_cast(regexp_extract(object ->> id_path, '^[0-9]+$') AS BIGINT) AS id,
    make_timestamp(epoch_us(try_strptime(object ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y'))) AS created_at,
    CASE
        WHEN object IS NULL THEN 'not_object'
        WHEN (object ->> id_path) IS NULL THEN 'missing_id'
        WHEN id IS NULL THEN 'bad_id'
    END AS reason
FROM objects
