WITH objects AS (SELECT *, count(*) OVER (PARTITION BY feed) AS lines FROM {{judged_lines}} WHERE object IS NOT NULL)
SELECT
    feed,
    entry.key AS json_key,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS line_count,
    count(*) / max(lines) AS share,
    count(DISTINCT file_name) AS batches,
    min(file_name) AS first_batch,
    max(file_name) AS last_batch
FROM objects, json_each(object) AS entry
GROUP BY 1, 2, 3
