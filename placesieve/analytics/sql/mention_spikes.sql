WITH daily AS (SELECT country_code, state, post_day, count(*) AS post_count FROM {{state_mentions}} GROUP BY ALL),
baselines AS (
    SELECT d.*, coalesce(sum(b.post_count), 0) AS total, coalesce(sum(b.post_count * b.post_count), 0) AS squares
    FROM daily AS d
    LEFT JOIN daily AS b
        ON b.country_code = d.country_code AND b.state = d.state AND d.post_day - b.post_day BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT
    country_code, state, post_day, post_count,
    total / 14 AS baseline_mean,
    sqrt(14 * squares - total * total) / 14 AS baseline_sd
FROM baselines
WHERE post_count >= 5
    AND 14 * post_count - total > 3 * sqrt(14 * squares - total * total)
    AND post_day >= (SELECT min(created_at)::DATE + 14 FROM {{distinct_posts}})
