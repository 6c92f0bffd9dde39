SELECT day::DATE AS batch_date, 'en_geo_' || strftime(day, '%Y-%m-%d') AS file_name
FROM generate_series(DATE '2020-02-01', DATE '2020-04-30', INTERVAL 1 DAY) AS days(day)
