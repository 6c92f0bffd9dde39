SELECT tweet_id, arg_min(file_name, seq) AS file_name, min(seq) AS seq FROM {{matching_posts}} GROUP BY tweet_id
