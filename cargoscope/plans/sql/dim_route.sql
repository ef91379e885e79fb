SELECT route_id AS route_key, name, origin_geography_key, dest_geography_key, distance_km, estimated_hours FROM dim_route
