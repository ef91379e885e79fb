SELECT CAST(k AS BIGINT) AS role_key, role_name
FROM (VALUES (1, 'driver'), (2, 'manager'), (3, 'dispatcher'), (4, 'warehouse_worker')) t(k, role_name)
