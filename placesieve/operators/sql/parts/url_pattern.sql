'(?i)(?:https?://|www\.[a-z0-9])[^' || {{whitespace_class}} || ']*'
