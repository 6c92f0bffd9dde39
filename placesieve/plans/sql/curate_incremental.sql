SELECT s.*, if(d.batch_date <= DATE '2020-03-31', 1, 2) AS run_no
FROM {{batch_summary}} AS s
JOIN {{study_days}} AS d USING (file_name)
WHERE file_name NOT IN (SELECT file_name FROM stage_files WHERE stage = 'cleaned')
