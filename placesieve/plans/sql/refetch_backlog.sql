SELECT
    tweet_id,
    min(file_name) AS first_file_name,
    if(tweet_id IN (SELECT id FROM payloads), 'no_text', 'not_returned') AS reason,
    (row_number() OVER (ORDER BY tweet_id) - 1) // 100 + 1 AS request_no
FROM {{matching_posts}}
WHERE tweet_id NOT IN (SELECT id FROM payloads WHERE full_text IS NOT NULL)
GROUP BY tweet_id
