SELECT seq, file_name, tweet_id, is_tweet_locations_inc_india FROM {{flagged_rows}}
