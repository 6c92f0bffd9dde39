WITH corpus AS (SELECT date_trunc('week', {{batch_day}})::DATE AS week_start, full_text FROM {{curate_corpus}}),
weeks AS (SELECT week_start, count(*) AS size FROM corpus GROUP BY ALL),
counts AS (
    SELECT week_start, term, count(*) AS size
    FROM (SELECT week_start, unnest(list_distinct(string_split(full_text, ' '))) AS term FROM corpus)
    GROUP BY ALL
),
rises AS (
    SELECT c.week_start, c.term, c.size AS week_rows, coalesce(p.size, 0) AS previous_rows, v.size / w.size AS ratio
    FROM counts AS c
    JOIN weeks AS w ON w.week_start = c.week_start
    JOIN weeks AS v ON v.week_start = c.week_start - 7
    LEFT JOIN counts AS p ON p.week_start = c.week_start - 7 AND p.term = c.term
    WHERE c.size >= 5
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY week_rows / (previous_rows + 1) DESC, term)::INT AS term_rank,
    term, week_rows, previous_rows,
    week_rows / (previous_rows + 1) * ratio AS growth
FROM rises
QUALIFY term_rank <= 20
