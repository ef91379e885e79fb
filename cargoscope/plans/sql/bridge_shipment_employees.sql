SELECT d.shipment_id AS shipment_fact_id, d.shipment_id, d.employee_id AS employee_key,
       CAST(CASE e.role WHEN 'driver' THEN 1 WHEN 'manager' THEN 2 WHEN 'dispatcher' THEN 3 ELSE 4 END AS BIGINT) AS role_key,
       CAST(count(*) AS INTEGER) AS event_count
FROM delivery_events d
JOIN employees e ON e.employee_id = d.employee_id
WHERE d.shipment_id IN (SELECT shipment_id FROM fact_shipments)
  AND e.role IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
  AND d.employee_id IN (SELECT employee_id FROM dim_employee)
GROUP BY d.shipment_id, d.employee_id, e.role
