-- The column full_text, cleaned: both passes over all six kinds of entity, then marks, white space and case.
(full_text)
    .regexp_replace({{url_pattern}}, ' ', 'g')
    .regexp_replace({{mention_pattern}}, ' ', 'g')
    .regexp_replace({{hashtag_pattern}}, ' ', 'g')
    .regexp_replace({{emoji_pattern}}, ' ', 'g')
    .regexp_replace({{smiley_pattern}}, ' ', 'g')
    .regexp_replace({{reserved_pattern}}, ' ', 'g')
    .regexp_replace({{url_pattern}}, ' $URL$ ', 'g')
    .regexp_replace({{mention_pattern}}, ' $MENTION$ ', 'g')
    .regexp_replace({{hashtag_pattern}}, ' $HASHTAG$ ', 'g')
    .regexp_replace({{emoji_pattern}}, ' $EMOJI$ ', 'g')
    .regexp_replace({{smiley_pattern}}, ' $SMILEY$ ', 'g')
    .regexp_replace({{reserved_pattern}}, ' $RESERVED$ ', 'g')
    .regexp_replace('[.,!?:;=*-]', ' ', 'g')
    .regexp_replace('[' || {{whitespace_class}} || ']+', ' ', 'g')
    .lower()
    .trim(' ')
