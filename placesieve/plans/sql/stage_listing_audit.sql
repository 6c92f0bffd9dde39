SELECT
    file_name, stage, size_bytes,
    CASE stage
        WHEN 'filtered' THEN india_specific_tweets
        WHEN 'hydrated' THEN india_specific_tweets_with_full_text
        WHEN 'merged' THEN india_specific_tweets_with_full_text + india_specific_tweets_without_full_text
        WHEN 'cleaned' THEN india_full_text_tweet_india_users + india_full_text_tweet_outside_india_users
        ELSE total_tweets
    END AS expected_rows
FROM (SELECT file_name, stage, max(size_bytes) AS size_bytes FROM stage_files GROUP BY ALL)
JOIN {{batch_summary}} USING (file_name)
WHERE coalesce(size_bytes, 0) = 0 AND expected_rows > 0
