SELECT
    file_name,
    india_specific_tweets AS id_rows,
    india_specific_tweets_with_full_text + india_specific_tweets_without_full_text AS merged_rows,
    india_full_text_tweet_india_users + india_full_text_tweet_outside_india_users AS corpus_rows,
    1::BIGINT AS summary_rows,
    if(month(batch_date) = 2, 1, 2) AS finished_in
FROM {{batch_summary}}
JOIN {{study_days}} USING (file_name)
