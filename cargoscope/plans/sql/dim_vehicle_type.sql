SELECT CAST(k AS BIGINT) AS vehicle_type_key, type_name
FROM (VALUES (1, 'truck'), (2, 'van'), (3, 'motorcycle'), (4, 'trailer')) t(k, type_name)
