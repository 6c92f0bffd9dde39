SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_name DESC) = 1
