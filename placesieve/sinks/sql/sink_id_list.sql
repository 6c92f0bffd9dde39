SELECT file_name, tweet_id::VARCHAR AS line FROM {{matching_posts}}
