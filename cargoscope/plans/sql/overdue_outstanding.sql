SELECT count(*) AS invoices, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, count(DISTINCT client_id) AS clients
FROM fact_invoices
WHERE status_name IN ('unpaid', 'overdue') AND due_at < DATE '2026-06-01'
