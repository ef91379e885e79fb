SELECT client_id, count(*) AS shipments, CAST(sum(declared_value_total) AS DECIMAL(38, 2)) AS declared_value
FROM fact_shipments
GROUP BY client_id
ORDER BY shipments DESC, declared_value DESC NULLS LAST, client_id
LIMIT 10
