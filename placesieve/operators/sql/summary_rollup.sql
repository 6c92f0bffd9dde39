WITH days AS (SELECT *, {{batch_day}} AS day FROM {{batch_summary}} WHERE day IS NOT NULL),
periods AS (
    SELECT 'week' AS level, date_trunc('week', day)::DATE AS period_start, * FROM days
    UNION ALL SELECT 'month', date_trunc('month', day)::DATE, * FROM days
    UNION ALL SELECT 'all', min(day) OVER (), * FROM days
)
SELECT
    level, period_start,
    count(*) AS batches,
    sum(total_tweets)::BIGINT AS total_posts,
    sum(india_specific_tweets)::BIGINT AS matching_posts,
    sum(india_specific_tweets_with_full_text)::BIGINT AS with_text,
    sum(india_specific_tweets_without_full_text)::BIGINT AS without_text,
    sum(india_full_text_tweet_india_users + india_full_text_tweet_outside_india_users)::BIGINT AS corpus_rows,
    matching_posts / total_posts AS match_rate,
    with_text / nullif(with_text + without_text, 0) AS text_rate
FROM periods
GROUP BY level, period_start
