WITH firsts AS (
    SELECT
        tweet_id, file_name,
        file_name = 'geo_place_update_11_6_2020' AS is_change,
        [geo.country_code, geo.state, geo.county, geo.city] AS g,
        [place.country_code, place.state, place.county, place.city] AS p
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY tweet_id, is_change ORDER BY seq) = 1
),
merged AS (
    SELECT
        tweet_id,
        coalesce(t.file_name, c.file_name) AS file_name,
        if(t.g IS NULL OR list_count(c.g) > 0, c.g, t.g) AS geo,
        if(t.p IS NULL OR list_count(c.p) > 0, c.p, t.p) AS place,
        CASE
            WHEN t.g IS NULL THEN 'inserted'
            WHEN geo IS DISTINCT FROM t.g OR place IS DISTINCT FROM t.p THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM (SELECT * FROM firsts WHERE NOT is_change) AS t
    FULL JOIN (SELECT * FROM firsts WHERE is_change) AS c USING (tweet_id)
)
SELECT
    tweet_id, file_name,
    geo[1] AS geo_country_code, geo[2] AS geo_state, geo[3] AS geo_county, geo[4] AS geo_city,
    place[1] AS place_country_code, place[2] AS place_state, place[3] AS place_county, place[4] AS place_city,
    outcome
FROM merged
