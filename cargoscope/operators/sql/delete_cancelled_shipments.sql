WITH doomed AS (
    SELECT shipment_id FROM shipments
    WHERE status = 'cancelled' AND shipment_id NOT IN (SELECT shipment_id FROM invoices)
), gone_items AS (
    SELECT item_id FROM shipment_items WHERE shipment_id IN (SELECT shipment_id FROM doomed)
), c AS (
    SELECT 'shipments' AS table_name, (SELECT count(*) FROM shipments) AS rows_before,
           (SELECT count(*) FROM shipments WHERE shipment_id IN (SELECT shipment_id FROM doomed)) AS rows_deleted
    UNION ALL SELECT 'shipment_items', (SELECT count(*) FROM shipment_items),
           (SELECT count(*) FROM shipment_items WHERE shipment_id IN (SELECT shipment_id FROM doomed))
    UNION ALL SELECT 'warehouse_inventory', (SELECT count(*) FROM warehouse_inventory),
           (SELECT count(*) FROM warehouse_inventory WHERE item_id IN (SELECT item_id FROM gone_items))
    UNION ALL SELECT 'delivery_events', (SELECT count(*) FROM delivery_events),
           (SELECT count(*) FROM delivery_events WHERE shipment_id IN (SELECT shipment_id FROM doomed))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM c
