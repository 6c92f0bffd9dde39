SELECT * FROM {{kept_posts}} WHERE is_tweet_locations_inc_india = 1
