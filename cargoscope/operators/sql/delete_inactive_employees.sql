WITH gone AS (SELECT employee_id FROM employees WHERE NOT is_active)
SELECT 'vehicles' AS table_name, vehicle_id AS row_id, assigned_driver AS old_employee_id, CAST(version + 1 AS INTEGER) AS version_after
FROM vehicles WHERE assigned_driver IN (SELECT employee_id FROM gone)
UNION ALL
SELECT 'delivery_events', event_id, employee_id, CAST(NULL AS INTEGER)
FROM delivery_events WHERE employee_id IN (SELECT employee_id FROM gone)
