SELECT file_name, tweet_id, is_user_india_based FROM {{matching_posts}}
