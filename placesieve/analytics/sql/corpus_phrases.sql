WITH pairs AS (
    SELECT unnest(terms[:-2]) AS first_term, unnest(terms[2:]) AS second_term
    FROM (SELECT string_split(full_text, ' ') AS terms FROM {{curate_corpus}})
    WHERE len(terms) > 1
),
counts AS (SELECT first_term, second_term, count(*) AS pair_count FROM pairs GROUP BY ALL)
SELECT
    *,
    pair_count * sum(pair_count) OVER ()
        / (sum(pair_count) OVER (PARTITION BY first_term) * sum(pair_count) OVER (PARTITION BY second_term)) AS lift
FROM counts
QUALIFY pair_count >= 5
