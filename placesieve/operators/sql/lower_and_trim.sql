SELECT id, file_name, fetched_at, trim(lower(full_text), ' ') AS full_text
FROM payloads
