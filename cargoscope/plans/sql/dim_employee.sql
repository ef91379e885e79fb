SELECT employee_id AS employee_key, full_name,
       CAST(CASE role WHEN 'driver' THEN 1 WHEN 'manager' THEN 2 WHEN 'dispatcher' THEN 3 ELSE 4 END AS BIGINT) AS role_key,
       hired_at AS hired_date
FROM dim_employee
