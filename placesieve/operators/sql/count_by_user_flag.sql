SELECT file_name, india_full_text_tweet_india_users, india_full_text_tweet_outside_india_users FROM {{batch_summary}}
