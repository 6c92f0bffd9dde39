WITH mentions AS (SELECT tweet_id, code, count(*) OVER (PARTITION BY code) AS total FROM {{country_mentions}})
SELECT
    a.code AS country_a, b.code AS country_b, count(*) AS pair_posts, a.total AS posts_a, b.total AS posts_b,
    count(*) * (SELECT count(DISTINCT tweet_id) FROM mentions) / (a.total * b.total) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.tweet_id = b.tweet_id AND a.code < b.code
GROUP BY a.code, b.code, a.total, b.total
