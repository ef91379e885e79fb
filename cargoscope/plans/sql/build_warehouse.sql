, bridge_groups AS (
    SELECT d.shipment_id, d.employee_id, e.role
    FROM delivery_events d JOIN employees e ON e.employee_id = d.employee_id
    GROUP BY d.shipment_id, d.employee_id, e.role
), bridge_ok AS (
    SELECT b.* FROM bridge_groups b
    WHERE b.shipment_id IN (SELECT shipment_id FROM fact_shipments)
      AND b.role IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
      AND b.employee_id IN (SELECT employee_id FROM dim_employee)
), counts AS (
    SELECT 'dwh.dim_geography' AS target_table, (SELECT count(*) FROM geo) AS rows_inserted, 0 AS source_rows
    UNION ALL SELECT 'dwh.dim_client', (SELECT count(*) FROM dim_client), (SELECT count(*) FROM client_accounts)
    UNION ALL SELECT 'dwh.dim_warehouse', (SELECT count(*) FROM dim_warehouse), (SELECT count(*) FROM warehouses)
    UNION ALL SELECT 'dwh.dim_vehicle', (SELECT count(*) FROM dim_vehicle), (SELECT count(*) FROM vehicles)
    UNION ALL SELECT 'dwh.dim_employee', (SELECT count(*) FROM dim_employee), (SELECT count(*) FROM employees)
    UNION ALL SELECT 'dwh.dim_route', (SELECT count(*) FROM dim_route), (SELECT count(*) FROM routes)
    UNION ALL SELECT 'dwh.fact_shipments', (SELECT count(*) FROM fact_shipments), (SELECT count(*) FROM shipments)
    UNION ALL SELECT 'dwh.fact_invoices', (SELECT count(*) FROM fact_invoices), (SELECT count(*) FROM invoices)
    UNION ALL SELECT 'dwh.bridge_shipment_employees', (SELECT count(*) FROM bridge_ok), (SELECT count(*) FROM bridge_groups)
)
SELECT target_table, rows_inserted,
       CASE WHEN target_table = 'dwh.dim_geography' THEN 0 ELSE source_rows - rows_inserted END AS errors_logged
FROM counts
