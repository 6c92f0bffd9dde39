SELECT
    *,
    [l.country_code FOR l IN tweet_locations] AS codes,
    coalesce(user_location.country_code = 'in', false)::INT AS is_user_india_based,
    coalesce(list_contains([l.country_code FOR l IN tweet_locations], 'in'), false)::INT AS is_tweet_locations_inc_india
FROM posts
