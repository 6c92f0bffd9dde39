SELECT seq, file_name, tweet_id
FROM {{kept_posts}}
