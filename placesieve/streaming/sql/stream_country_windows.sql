SELECT
    time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(hours_back) AS window_start,
    code AS country_code,
    count(*) AS post_count,
    count(*) FILTER (author_country = code) AS local_posts
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {{country_mentions}})
WHERE created_at IS NOT NULL
GROUP BY ALL
