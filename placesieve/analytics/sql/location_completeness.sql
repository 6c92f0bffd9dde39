WITH kept AS {{kept_posts}},
locations AS (
    SELECT file_name, 'user_location' AS source, seq, user_location AS l FROM kept
    UNION ALL SELECT file_name, 'geo', seq, geo FROM kept
    UNION ALL SELECT file_name, 'place', seq, place FROM kept
    UNION ALL SELECT file_name, 'tweet_locations', seq, unnest(tweet_locations) FROM kept
    UNION ALL SELECT DISTINCT file_name, 'tweet_locations', NULL, NULL FROM kept
)
SELECT
    file_name, source,
    count(seq) AS locations,
    count(*) FILTER (l.country_code <> '') AS with_country,
    count(*) FILTER (l.state <> '') AS with_state,
    count(*) FILTER (l.county <> '') AS with_county,
    count(*) FILTER (l.city <> '') AS with_city,
    count(*) FILTER (NOT regexp_full_match(l.country_code, '[a-z]{2}')) AS odd_codes,
    count(*) FILTER (l.country_code <> 'in' AND translate(trim(l.country_code, ' '), 'IN', 'in') = 'in') AS near_misses
FROM locations
GROUP BY file_name, source
