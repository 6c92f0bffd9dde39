SELECT
    seq, file_name, id, created_at,
    try_cast(regexp_extract(object ->> '$.user.id', '^[0-9]+$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(object ->> '$.retweeted_status.id', '^[0-9]+$') AS BIGINT) AS retweeted_status_id,
    if(json_type(object, '$.full_text') = 'VARCHAR', object ->> '$.full_text', NULL) AS full_text,
    if(json_type(object, '$.lang') = 'VARCHAR', object ->> '$.lang', NULL) AS lang
FROM {{judged_lines}}
WHERE feed = 'payloads' AND reason IS NULL
