SELECT
    seq, file_name, tweet_id,
    user_location.country_code AS user_location_country_code,
    user_location.state AS user_location_state,
    user_location.county AS user_location_county,
    user_location.city AS user_location_city,
    geo.country_code AS geo_country_code,
    geo.state AS geo_state,
    geo.county AS geo_county,
    geo.city AS geo_city,
    place.country_code AS place_country_code,
    place.state AS place_state,
    place.county AS place_county,
    place.city AS place_city
FROM posts
