SELECT warehouse_id AS warehouse_key, name, geography_key, capacity_m3 FROM dim_warehouse
