SELECT
    tweet_id, file_name, cleaned AS full_text, is_user_india_based,
    count(*) OVER (PARTITION BY tweet_id) AS corpus_rows,
    count(DISTINCT file_name) OVER (PARTITION BY tweet_id) AS batches
FROM {{merged_rows}}
WHERE cleaned <> ''
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_name, fetched_at DESC) = 1
