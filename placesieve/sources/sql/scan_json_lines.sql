SELECT
    seq, file_name, id AS tweet_id, created_at,
    try_cast(regexp_extract(object ->> '$.user_id', '^[0-9]+$') AS BIGINT) AS user_id,
    if(json_type(object, '$.user_location.country_code') = 'VARCHAR', object ->> '$.user_location.country_code', NULL)
        AS user_country,
    if(json_type(object, '$.geo.country_code') = 'VARCHAR', object ->> '$.geo.country_code', NULL) AS geo_country,
    if(json_type(object, '$.place.country_code') = 'VARCHAR', object ->> '$.place.country_code', NULL) AS place_country,
    if(json_type(object, '$.tweet_locations') = 'ARRAY', json_array_length(object, '$.tweet_locations'), NULL)::INT
        AS mention_count
FROM {{judged_lines}}
WHERE feed = 'posts' AND reason IS NULL
