SELECT route_key, count(*) AS measured, avg(days_in_transit) AS avg_days_in_transit
FROM fact_shipments
WHERE route_key IS NOT NULL AND days_in_transit IS NOT NULL
GROUP BY route_key
