-- Rows deleted, refused or cleared when retired warehouses, vehicles, routes and old cancelled shipments are deleted.
WITH gone_warehouse AS (SELECT DISTINCT warehouse_id AS id FROM warehouses WHERE NOT is_active),
gone_vehicle AS (SELECT DISTINCT vehicle_id AS id FROM vehicles WHERE year < 2010),
gone_route AS (SELECT DISTINCT route_id AS id FROM routes WHERE distance_km IS NULL),
ships AS (
    SELECT *, coalesce(status = 'cancelled' AND scheduled_date < DATE '2024-01-01', false) AS asked,
           EXISTS (SELECT 1 FROM invoices i WHERE i.shipment_id = s.shipment_id) AS invoiced,
           (SELECT count(*) FROM gone_warehouse WHERE id = s.origin_warehouse)
             + (SELECT count(*) FROM gone_warehouse WHERE id = s.dest_warehouse)
             + (SELECT count(*) FROM gone_vehicle WHERE id = s.vehicle_id)
             + (SELECT count(*) FROM gone_route WHERE id = s.route_id) AS lost
    FROM shipments s
),
gone_shipment AS (SELECT DISTINCT shipment_id AS id FROM ships WHERE asked AND NOT invoiced),
gone_item AS (SELECT item_id AS id FROM shipment_items WHERE shipment_id IN (SELECT id FROM gone_shipment WHERE id IS NOT NULL))
SELECT 'warehouses' AS table_name, warehouse_id AS row_id, 'deleted' AS outcome, CAST(NULL AS INTEGER) AS version_after FROM warehouses WHERE NOT is_active
UNION ALL SELECT 'vehicles', vehicle_id, 'deleted', NULL FROM vehicles WHERE year < 2010
UNION ALL SELECT 'routes', route_id, 'deleted', NULL FROM routes WHERE distance_km IS NULL
UNION ALL SELECT 'shipments', shipment_id, CASE WHEN invoiced THEN 'refused' ELSE 'deleted' END, NULL FROM ships WHERE asked
UNION ALL SELECT 'shipments', shipment_id, 'cleared', version + lost FROM ships WHERE lost > 0 AND (invoiced OR NOT asked)
UNION ALL SELECT 'shipment_items', item_id, 'deleted', NULL FROM shipment_items WHERE shipment_id IN (SELECT id FROM gone_shipment WHERE id IS NOT NULL)
UNION ALL SELECT 'delivery_events', event_id, 'deleted', NULL FROM delivery_events WHERE shipment_id IN (SELECT id FROM gone_shipment WHERE id IS NOT NULL)
UNION ALL SELECT 'warehouse_inventory', inventory_id, 'deleted', NULL FROM warehouse_inventory
WHERE item_id IN (SELECT id FROM gone_item WHERE id IS NOT NULL) OR warehouse_id IN (SELECT id FROM gone_warehouse WHERE id IS NOT NULL)
