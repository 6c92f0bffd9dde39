SELECT
    id, file_name, fetched_at,
    (full_text)
        .regexp_replace({{url_pattern}}, ' $URL$ ', 'g')
        .regexp_replace({{mention_pattern}}, ' $MENTION$ ', 'g')
        .regexp_replace({{hashtag_pattern}}, ' $HASHTAG$ ', 'g')
        .regexp_replace({{emoji_pattern}}, ' $EMOJI$ ', 'g')
        .regexp_replace({{smiley_pattern}}, ' $SMILEY$ ', 'g')
        .regexp_replace({{reserved_pattern}}, ' $RESERVED$ ', 'g') AS masked_text
FROM payloads
