SELECT file_name, tweet_id, cleaned AS full_text, is_user_india_based FROM {{merged_rows}} WHERE cleaned <> ''
