WITH texts AS (SELECT id, retweeted_status_id AS original_id, {{cleaned_text}} AS cleaned FROM {{latest_payloads}})
SELECT r.id, r.original_id, (o.cleaned IS NOT NULL)::INT AS restored, coalesce(o.cleaned, r.cleaned) AS full_text
FROM texts AS r
LEFT JOIN texts AS o ON o.id = r.original_id
WHERE r.original_id IS NOT NULL
