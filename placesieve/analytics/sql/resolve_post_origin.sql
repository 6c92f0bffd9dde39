WITH named AS (
    SELECT
        tweet_id, user_id, created_at,
        CASE geo_source WHEN 'coordinates' THEN geo WHEN 'place' THEN place WHEN 'user_location' THEN user_location END
            AS origin
    FROM {{distinct_posts}}
),
located AS (SELECT * FROM named WHERE origin.country_code <> ''),
lenders AS (SELECT user_id, created_at, max(tweet_id) AS tweet_id FROM located GROUP BY ALL),
borrowed AS (
    SELECT p.tweet_id, l.tweet_id AS lender
    FROM named AS p
    ASOF JOIN lenders AS l ON l.user_id = p.user_id AND l.created_at <= p.created_at
    WHERE l.created_at >= p.created_at - INTERVAL 168 HOURS
)
SELECT p.tweet_id, o.tweet_id AS origin_tweet_id, o.origin.country_code, o.origin.state, o.origin.county, o.origin.city
FROM named AS p
LEFT JOIN borrowed AS b ON b.tweet_id = p.tweet_id
LEFT JOIN located AS o ON o.tweet_id = if(p.origin.country_code <> '', p.tweet_id, b.lender)
