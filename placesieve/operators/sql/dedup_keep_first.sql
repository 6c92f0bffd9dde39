SELECT seq, file_name, tweet_id, created_at, user_id, geo_source FROM {{kept_posts}}
