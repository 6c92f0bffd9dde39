SELECT id, file_name, fetched_at, {{cleaned_text}} AS full_text
FROM payloads
