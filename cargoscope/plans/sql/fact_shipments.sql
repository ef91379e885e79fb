SELECT shipment_id AS shipment_fact_id, shipment_id, client_key, vehicle_key, route_key,
       origin_warehouse AS origin_warehouse_key, dest_warehouse AS dest_warehouse_key, CAST(status_key AS BIGINT) AS status_key,
       CAST(strftime(scheduled_date, '%Y%m%d') AS INTEGER) AS scheduled_date_key,
       CASE WHEN delivered_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(delivered_date, '%Y%m%d') AS INTEGER) END AS delivered_date_key,
       total_weight_kg, total_volume_m3, CAST(item_count AS INTEGER) AS item_count,
       CAST(declared_value_total AS DECIMAL(14, 2)) AS declared_value_total, distance_km,
       CAST(days_in_transit AS INTEGER) AS days_in_transit
FROM fact_shipments
