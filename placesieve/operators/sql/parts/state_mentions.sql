SELECT DISTINCT tweet_id, created_at::DATE AS post_day, l.country_code, l.state
FROM (SELECT tweet_id, created_at, unnest(tweet_locations) AS l FROM {{distinct_posts}})
WHERE l.country_code <> '' AND l.state <> '' AND created_at IS NOT NULL
