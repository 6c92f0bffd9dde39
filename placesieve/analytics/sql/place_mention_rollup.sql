SELECT
    CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'country' END
        AS level,
    country_code, state, county, city,
    count(*) AS mentions,
    count(DISTINCT tweet_id) AS post_count,
    count(DISTINCT user_id) AS authors
FROM (SELECT tweet_id, user_id, unnest(tweet_locations, recursive := true) FROM {{distinct_posts}})
WHERE country_code IS NOT NULL
GROUP BY country_code, ROLLUP (state, county, city)
