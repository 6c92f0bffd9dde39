WITH uses AS (
    SELECT row_id, is_user_india_based, unnest(string_split(full_text, ' ')) AS term
    FROM (SELECT *, row_number() OVER () AS row_id FROM {{curate_corpus}})
),
counts AS (
    SELECT
        term,
        count(*) FILTER (is_user_india_based = 1) AS local_count,
        count(*) FILTER (is_user_india_based = 0) AS other_count,
        count(DISTINCT row_id) AS corpus_rows
    FROM uses
    GROUP BY term
)
SELECT
    *,
    ((local_count + 1) / (sum(local_count) OVER () + count(*) OVER ()))
        / ((other_count + 1) / (sum(other_count) OVER () + count(*) OVER ())) AS usage_ratio
FROM counts
