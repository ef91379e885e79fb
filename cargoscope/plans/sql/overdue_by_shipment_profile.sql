SELECT s.status_name AS shipment_status, count(*) AS invoices,
       count(*) FILTER (WHERE i.status_name = 'overdue') AS overdue,
       (count(*) FILTER (WHERE i.status_name = 'overdue')) / count(*)::DOUBLE AS overdue_rate
FROM fact_invoices i
JOIN fact_shipments s ON s.shipment_id = i.shipment_id
GROUP BY s.status_name
