SELECT client_id, count(*) AS overdue_invoices, CAST(sum(amount) AS DECIMAL(38, 2)) AS overdue_amount
FROM fact_invoices
WHERE status_name = 'overdue'
GROUP BY client_id
ORDER BY overdue_invoices DESC, client_id
LIMIT 10
