WITH expected AS (
    SELECT DISTINCT s.origin_warehouse AS warehouse_id, i.item_id
    FROM shipments s JOIN shipment_items i ON i.shipment_id = s.shipment_id
    WHERE s.status IN ('pending', 'in_transit') AND s.origin_warehouse IS NOT NULL
), recorded AS (
    SELECT DISTINCT warehouse_id, item_id FROM warehouse_inventory WHERE removed_at IS NULL
)
SELECT warehouse_id, item_id, 'not_recorded' AS side FROM (SELECT * FROM expected EXCEPT SELECT * FROM recorded) a
UNION ALL
SELECT warehouse_id, item_id, 'not_expected' AS side FROM (SELECT * FROM recorded EXCEPT SELECT * FROM expected) b
