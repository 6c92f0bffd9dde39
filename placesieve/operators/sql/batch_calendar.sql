WITH span AS (SELECT min({{batch_day}}) AS first_day, max({{batch_day}}) AS last_day FROM posts),
days AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS batch_date FROM span)
SELECT batch_date, 'en_geo_' || batch_date AS file_name, count(seq) AS post_rows
FROM days
LEFT JOIN posts ON posts.file_name = 'en_geo_' || batch_date
GROUP BY batch_date
