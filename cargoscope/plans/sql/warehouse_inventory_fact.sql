, item AS (SELECT DISTINCT item_id, shipment_id, quantity, volume_m3, declared_value FROM shipment_items)
SELECT w.inventory_id, w.item_id, i.shipment_id, w.warehouse_id AS warehouse_key,
       CAST(strftime(w.stored_at, '%Y%m%d') AS INTEGER) AS stored_date_key,
       CASE WHEN CAST(w.removed_at AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(w.removed_at, '%Y%m%d') AS INTEGER) END AS removed_date_key,
       CAST(w.removed_at AS DATE) - CAST(w.stored_at AS DATE) AS days_stored,
       i.quantity, i.volume_m3 * i.quantity AS volume_m3, i.declared_value
FROM warehouse_inventory w
LEFT JOIN item i ON i.item_id = w.item_id
WHERE CAST(w.stored_at AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  AND w.warehouse_id IN (SELECT warehouse_id FROM dim_warehouse WHERE warehouse_id IS NOT NULL)
