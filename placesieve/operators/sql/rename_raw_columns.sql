SELECT
    seq, file_name, tweet_id,
    to_json(user_location)::VARCHAR AS user_location_raw,
    to_json(geo)::VARCHAR AS geo_raw,
    to_json(place)::VARCHAR AS place_raw,
    to_json(tweet_locations)::VARCHAR AS tweet_locations_raw
FROM posts
