SELECT file_name, india_specific_tweets_with_full_text, india_specific_tweets_without_full_text FROM {{batch_summary}}
