SELECT s.shipment_id, s.client_id, coalesce(m.n, 0) AS matches,
       CASE WHEN m.n = 1 THEN 'found' WHEN m.n IS NULL THEN 'P0002' ELSE 'P0003' END AS outcome,
       CASE WHEN m.n = 1 THEN m.k END AS client_key
FROM shipments s
LEFT JOIN (SELECT client_id, count(*) AS n, min(client_key) AS k FROM dim_client GROUP BY client_id) m ON m.client_id = s.client_id
