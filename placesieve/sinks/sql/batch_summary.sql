WITH post_counts AS (
    SELECT
        file_name,
        count(*) AS total_tweets,
        count(*) FILTER (is_tweet_locations_inc_india = 1) AS india_specific_tweets,
        count(*) FILTER (is_tweet_locations_inc_india = 0) AS outside_india_tweets
    FROM {{kept_posts}}
    GROUP BY file_name
)
SELECT
    c.*,
    count(m.full_text) AS india_specific_tweets_with_full_text,
    count(m.tweet_id) FILTER (m.full_text IS NULL) AS india_specific_tweets_without_full_text,
    count(*) FILTER (m.cleaned <> '' AND m.is_user_india_based = 1) AS india_full_text_tweet_india_users,
    count(*) FILTER (m.cleaned <> '' AND m.is_user_india_based = 0) AS india_full_text_tweet_outside_india_users
FROM post_counts AS c
LEFT JOIN {{merged_rows}} AS m ON m.file_name = c.file_name
GROUP BY ALL
