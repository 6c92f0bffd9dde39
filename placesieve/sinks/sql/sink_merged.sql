SELECT
    file_name, tweet_id, user_location.city AS user_city, len(tweet_locations)::INT AS mention_count,
    is_user_india_based, fetched_at, nullif(full_text, '') AS full_text
FROM {{merged_rows}}
