SELECT file_name, tweet_id FROM {{matching_posts}}
