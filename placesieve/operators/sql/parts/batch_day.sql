try_cast(regexp_extract(file_name, '^en_geo_(\d{4}-\d\d-\d\d)$', 1) AS DATE)
