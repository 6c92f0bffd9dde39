WITH per_post AS (
    SELECT
        file_name,
        bool_or(NOT early) AS affected,
        count(*) FILTER (early AND cleaned <> '') AS corpus_before,
        count(*) FILTER (cleaned <> '') AS corpus_after,
        if(bool_or(early), count(*) FILTER (early AND full_text IS NULL), 1) AS without_text_before,
        count(*) FILTER (full_text IS NULL) AS without_text_after
    FROM (SELECT *, fetched_at < TIMESTAMP '2020-04-01' AS early FROM {{merged_rows}})
    GROUP BY file_name, tweet_id
)
SELECT
    file_name,
    coalesce(bool_or(affected), false)::INT AS affected,
    coalesce(sum(corpus_before), 0)::BIGINT AS corpus_before,
    coalesce(sum(corpus_after), 0)::BIGINT AS corpus_after,
    coalesce(sum(without_text_before), 0)::BIGINT AS without_text_before,
    coalesce(sum(without_text_after), 0)::BIGINT AS without_text_after
FROM (SELECT DISTINCT file_name FROM posts)
LEFT JOIN per_post USING (file_name)
GROUP BY file_name
