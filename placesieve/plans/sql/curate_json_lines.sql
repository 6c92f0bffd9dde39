WITH kept AS (
    SELECT *
    FROM {{judged_lines}}
    WHERE feed = 'posts' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY seq) = 1
),
texts AS (SELECT file_name, id, {{cleaned_text}} AS cleaned FROM {{scan_payload_lines}})
SELECT
    file_name, id AS tweet_id, cleaned AS full_text,
    coalesce((object ->> '$.user_location.country_code') = 'in', false)::INT AS is_user_india_based
FROM kept
JOIN texts USING (file_name, id)
WHERE list_contains(object ->> '$.tweet_locations[*].country_code', 'in') AND cleaned <> ''
