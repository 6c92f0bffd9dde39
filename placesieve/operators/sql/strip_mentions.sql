SELECT id, file_name, fetched_at, regexp_replace(full_text, {{mention_pattern}}, ' ', 'g') AS full_text
FROM payloads
