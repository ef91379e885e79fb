SELECT v.type_name, count(*) AS measured, avg(f.days_in_transit) AS avg_days_in_transit
FROM fact_shipments f
LEFT JOIN (SELECT vehicle_id, type AS type_name FROM dim_vehicle) v ON v.vehicle_id = f.vehicle_key
WHERE f.days_in_transit IS NOT NULL
GROUP BY v.type_name
