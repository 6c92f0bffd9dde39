(full_text)
    .regexp_replace({{url_pattern}}, ' ', 'g')
    .regexp_replace({{mention_pattern}}, ' ', 'g')
    .regexp_extract_all({{hashtag_pattern}})
    .list_transform(lambda tag: lower(tag[2:]))
    .list_distinct()
