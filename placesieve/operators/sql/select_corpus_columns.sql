SELECT file_name, tweet_id, full_text, is_user_india_based FROM {{merged_rows}}
