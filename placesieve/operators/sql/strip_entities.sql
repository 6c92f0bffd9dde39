SELECT
    id, file_name, fetched_at,
    regexp_replace(full_text, {{url_pattern}}, ' ', 'g') AS no_urls,
    regexp_replace(full_text, {{mention_pattern}}, ' ', 'g') AS no_mentions,
    regexp_replace(full_text, {{hashtag_pattern}}, ' ', 'g') AS no_hashtags,
    regexp_replace(full_text, {{emoji_pattern}}, ' ', 'g') AS no_emojis,
    regexp_replace(full_text, {{smiley_pattern}}, ' ', 'g') AS no_smileys,
    regexp_replace(full_text, {{reserved_pattern}}, ' ', 'g') AS no_reserved
FROM payloads
