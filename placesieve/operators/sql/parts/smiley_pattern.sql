'[:;=]-?(?:[()]+|[DPpOo/](?:[' || {{whitespace_class}} || ']|\z))'
