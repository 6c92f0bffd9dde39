SELECT
    k.file_name, k.tweet_id, k.seq,
    f.* EXCLUDE (seq, file_name, tweet_id),
    a.* EXCLUDE (seq, file_name, tweet_id),
    k.is_user_india_based, k.is_tweet_locations_inc_india
FROM {{kept_posts}} AS k
JOIN {{flatten_all_locations}} AS f ON f.seq = k.seq
JOIN {{project_location_arrays}} AS a ON a.seq = k.seq
