WITH days AS (
    SELECT *, (SELECT list(stage) FROM stage_files AS s WHERE s.file_name = d.file_name) AS stages
    FROM {{study_days}} AS d
)
SELECT
    batch_date, file_name,
    CASE
        WHEN list_contains(stages, 'cleaned') THEN 'skip'
        WHEN list_contains(stages, 'merged') THEN 'reclean'
        WHEN list_contains(stages, 'hydrated') THEN 'merge'
        WHEN list_has_any(stages, ['downloaded', 'extracted', 'filtered']) THEN 'fetch'
        ELSE 'download'
    END AS next_step,
    (SELECT count(*) FROM posts WHERE posts.file_name = days.file_name) AS post_rows
FROM days
