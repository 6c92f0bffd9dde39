SELECT
    seq, file_name, tweet_id,
    user_location.country_code AS user_location_country_code,
    user_location.state AS user_location_state,
    user_location.county AS user_location_county,
    user_location.city AS user_location_city
FROM posts
