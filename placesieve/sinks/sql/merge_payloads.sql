SELECT
    file_name, tweet_id, created_at AS created_at_x, user_id AS user_id_x, is_user_india_based,
    is_tweet_locations_inc_india, fetched_at, created_at_y, user_id_y, full_text, lang
FROM {{merged_rows}}
