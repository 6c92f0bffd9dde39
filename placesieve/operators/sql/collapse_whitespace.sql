SELECT id, file_name, fetched_at, regexp_replace(full_text, '[' || {{whitespace_class}} || ']+', ' ', 'g') AS full_text
FROM payloads
