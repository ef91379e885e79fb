SELECT f.client_id, f.account_rows,
       (SELECT count(*) FROM account_revisions r WHERE r.client_id = f.client_id) AS revision_rows,
       (SELECT count(*) FROM dim_client d WHERE d.client_id = f.client_id) AS dimension_rows
FROM (SELECT client_id, count(*) AS account_rows FROM client_accounts GROUP BY client_id) f
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.client_id = f.client_id AND s.scheduled_date >= DATE '2023-06-01')
