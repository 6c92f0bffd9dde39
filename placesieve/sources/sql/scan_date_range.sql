SELECT seq, file_name, tweet_id, created_at, user_id, len(tweet_locations)::INT AS mention_count
FROM posts
WHERE file_name IN (SELECT file_name FROM {{study_days}})
