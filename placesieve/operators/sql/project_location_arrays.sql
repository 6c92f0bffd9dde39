SELECT
    seq, file_name, tweet_id,
    if(tweet_locations = [], '', array_to_string([coalesce(l.country_code, '~') FOR l IN tweet_locations], '|'))
        AS tweet_locations_country_code,
    if(tweet_locations = [], '', array_to_string([coalesce(l.state, '~') FOR l IN tweet_locations], '|'))
        AS tweet_locations_state,
    if(tweet_locations = [], '', array_to_string([coalesce(l.county, '~') FOR l IN tweet_locations], '|'))
        AS tweet_locations_county,
    if(tweet_locations = [], '', array_to_string([coalesce(l.city, '~') FOR l IN tweet_locations], '|'))
        AS tweet_locations_city
FROM posts
