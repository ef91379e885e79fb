SELECT vehicle_id AS vehicle_key, plate_number, model, CAST(vehicle_type_key AS BIGINT) AS vehicle_type_key,
       capacity_kg, capacity_m3, CAST(year AS SMALLINT) AS manufacture_year
FROM dim_vehicle
