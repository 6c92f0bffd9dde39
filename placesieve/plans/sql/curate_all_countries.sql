WITH kept AS (SELECT *, count(*) OVER (PARTITION BY file_name) AS batch_posts FROM {{kept_posts}}),
members AS (
    SELECT file_name, tweet_id, batch_posts, user_location.country_code AS author, unnest(list_distinct(codes)) AS code
    FROM kept
),
texts AS (SELECT file_name, id AS tweet_id, {{cleaned_text}} AS cleaned FROM payloads)
SELECT
    file_name, code AS country_code,
    count(DISTINCT tweet_id) AS country_posts,
    batch_posts - country_posts AS other_posts,
    count(cleaned) AS with_text,
    count(*) FILTER (cleaned IS NULL) AS without_text,
    count(*) FILTER (cleaned <> '' AND author = code) AS local_rows,
    count(*) FILTER (cleaned <> '' AND author IS DISTINCT FROM code) AS other_rows
FROM members
LEFT JOIN texts USING (file_name, tweet_id)
WHERE regexp_full_match(code, '[a-z]{2}')
GROUP BY file_name, code, batch_posts
