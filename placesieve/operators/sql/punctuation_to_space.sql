SELECT id, file_name, fetched_at, translate(full_text, '.,!?:;=*-', repeat(' ', 9)) AS full_text
FROM payloads
