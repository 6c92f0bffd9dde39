SELECT tweet_id, user_id, created_at, user_location.country_code AS author_country, unnest(list_distinct(codes)) AS code
FROM {{distinct_posts}}
