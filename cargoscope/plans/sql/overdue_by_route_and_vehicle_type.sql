SELECT CASE GROUPING(s.route_key, t.vehicle_type) WHEN 0 THEN 'route_and_type' WHEN 1 THEN 'route' WHEN 2 THEN 'vehicle_type' ELSE 'all' END AS level,
       s.route_key, t.vehicle_type, count(*) AS invoices,
       count(*) FILTER (WHERE i.status_name = 'overdue') AS overdue,
       (count(*) FILTER (WHERE i.status_name = 'overdue')) / count(*)::DOUBLE AS overdue_rate
FROM fact_invoices i
JOIN fact_shipments s ON s.shipment_id = i.shipment_id
LEFT JOIN (SELECT vehicle_id, min(type) AS vehicle_type FROM dim_vehicle GROUP BY vehicle_id) t ON t.vehicle_id = s.vehicle_key
GROUP BY CUBE (s.route_key, t.vehicle_type)
