WITH t AS (
    SELECT shipment_id, CAST(round(sum(weight_kg * quantity), 2) AS DECIMAL(20, 2)) AS item_weight_kg, count(*) AS n
    FROM shipment_items GROUP BY shipment_id
)
SELECT s.shipment_id, s.total_weight_kg AS stored_weight_kg, t.item_weight_kg,
       CAST(s.total_weight_kg - t.item_weight_kg AS DECIMAL(21, 2)) AS difference,
       CASE WHEN t.n IS NULL THEN 'no_items'
            WHEN s.total_weight_kg IS NULL THEN 'no_stored'
            WHEN t.item_weight_kg IS NULL THEN 'no_item_weight'
            WHEN abs(s.total_weight_kg - t.item_weight_kg) <= t.item_weight_kg * 0.01 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM shipments s LEFT JOIN t ON t.shipment_id = s.shipment_id
