WITH mentions AS (
    SELECT * FROM {{state_mentions}} WHERE country_code = 'in' AND post_day BETWEEN '2020-02-01' AND '2020-04-30'
),
series AS (
    SELECT state, post_day, count(tweet_id) AS post_count
    FROM (SELECT state, batch_date AS post_day FROM (SELECT DISTINCT state FROM mentions), {{study_days}})
    LEFT JOIN mentions USING (state, post_day)
    GROUP BY state, post_day
)
SELECT
    *,
    avg(post_count) OVER (PARTITION BY state ORDER BY post_day ROWS 6 PRECEDING) AS avg_7d,
    sum(post_count) OVER (PARTITION BY state ORDER BY post_day)::BIGINT AS running_total
FROM series
