SELECT file_name, count(DISTINCT tweet_id) AS total_tweets FROM posts GROUP BY file_name
