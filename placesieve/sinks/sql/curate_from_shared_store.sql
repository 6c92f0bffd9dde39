SELECT p.file_name, p.tweet_id, y.cleaned AS full_text, p.is_user_india_based, y.file_name AS fetched_for
FROM {{matching_posts}} AS p
JOIN (SELECT *, {{cleaned_text}} AS cleaned FROM {{latest_payloads}}) AS y ON y.id = p.tweet_id
WHERE y.cleaned <> ''
