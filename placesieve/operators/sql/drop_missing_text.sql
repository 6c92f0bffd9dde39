SELECT * FROM {{clean_text}} WHERE full_text <> ''
