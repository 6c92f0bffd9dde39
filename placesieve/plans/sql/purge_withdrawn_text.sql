SELECT
    c.file_name,
    count(*) AS rows_before,
    count(y.id) AS rows_deleted,
    count(DISTINCT y.id) AS ids_deleted,
    rows_before - rows_deleted AS rows_after
FROM {{curate_corpus}} AS c
LEFT JOIN {{latest_payloads}} AS y ON y.id = c.tweet_id AND y.full_text IS NULL
GROUP BY c.file_name
