SELECT route_key, count(*) AS shipments,
       count(*) FILTER (WHERE status_name = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status_name = 'returned') AS returned,
       (count(*) FILTER (WHERE status_name = 'cancelled')) / count(*)::DOUBLE AS cancel_rate,
       (count(*) FILTER (WHERE status_name = 'returned')) / count(*)::DOUBLE AS return_rate,
       (count(*) FILTER (WHERE status_name IN ('cancelled', 'returned'))) / count(*)::DOUBLE AS failure_rate
FROM fact_shipments
WHERE route_key IS NOT NULL
GROUP BY route_key
ORDER BY failure_rate DESC, route_key
