SELECT id, file_name, fetched_at, full_text FROM payloads WHERE id IN (SELECT tweet_id FROM {{matching_posts}})
