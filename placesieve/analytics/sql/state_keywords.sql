WITH corpus AS (
    SELECT
        list_distinct(string_split(cleaned, ' ')) AS terms,
        list_distinct([l.state FOR l IN tweet_locations IF l.country_code = 'in' AND l.state <> '']) AS states
    FROM {{merged_rows}}
    WHERE cleaned <> ''
),
by_state AS (SELECT unnest(states) AS state, terms FROM corpus),
pairs AS (SELECT *, count(*) AS state_rows FROM (SELECT state, unnest(terms) AS term FROM by_state) GROUP BY ALL)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY state_rows / corpus_rows DESC, state_rows DESC, term)::INT
        AS term_rank,
    term, state_rows, corpus_rows,
    state_rows / corpus_rows * (SELECT count(*) FROM corpus) / state_size AS lift
FROM pairs
JOIN (SELECT term, count(*) AS corpus_rows FROM (SELECT unnest(terms) AS term FROM corpus) GROUP BY term) USING (term)
JOIN (SELECT state, count(*) AS state_size FROM by_state GROUP BY state) USING (state)
WHERE state_rows >= 3
QUALIFY term_rank <= 10
