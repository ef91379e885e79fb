SELECT shipment_id,
       CAST(round(sum(weight_kg * quantity), 2) AS DECIMAL(20, 2)) AS total_weight_kg,
       CAST(round(sum(volume_m3 * quantity), 2) AS DECIMAL(20, 2)) AS total_volume_m3,
       CAST(sum(declared_value) AS DECIMAL(22, 2)) AS declared_value_total,
       count(*) AS item_rows
FROM shipment_items
GROUP BY shipment_id
