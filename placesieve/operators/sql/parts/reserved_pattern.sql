'(?:^|[' || {{whitespace_class}} || '])(?:(?:RT|FAV)(?:[' || {{whitespace_class}} || ':]+|\z))+'
