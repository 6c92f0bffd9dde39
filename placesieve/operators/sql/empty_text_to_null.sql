SELECT * REPLACE (nullif(full_text, '') AS full_text) FROM {{clean_text}}
