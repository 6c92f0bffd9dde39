SELECT file_name, india_specific_tweets, outside_india_tweets FROM {{batch_summary}}
