WITH requested AS (SELECT DISTINCT client_id FROM client_accounts WHERE created_at < TIMESTAMP '2019-01-01 00:00:00')
SELECT client_id, 'shipments' AS blocking_table, shipment_id AS blocking_id FROM shipments WHERE client_id IN (SELECT client_id FROM requested)
UNION ALL
SELECT client_id, 'invoices', invoice_id FROM invoices WHERE client_id IN (SELECT client_id FROM requested)
