WITH corpus AS {{curate_corpus}},
daily AS (SELECT * FROM corpus JOIN {{study_days}} USING (file_name))
SELECT *, (SELECT count(*) FROM daily WHERE daily.tweet_id = corpus.tweet_id) AS daily_rows
FROM corpus
WHERE file_name = 'geo_place_update_11_6_2020'
