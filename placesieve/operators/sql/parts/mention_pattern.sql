'@[A-Za-z0-9_]+'
