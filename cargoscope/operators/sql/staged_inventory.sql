SELECT DISTINCT s.origin_warehouse AS warehouse_id, i.item_id, s.created_at AS stored_at
FROM shipments s
JOIN shipment_items i ON i.shipment_id = s.shipment_id
WHERE s.status IN ('pending', 'in_transit') AND s.origin_warehouse IS NOT NULL
