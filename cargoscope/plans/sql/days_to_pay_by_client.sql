SELECT client_id, count(*) AS paid_invoices, avg(days_to_pay) AS avg_days_to_pay
FROM fact_invoices
WHERE days_to_pay IS NOT NULL
GROUP BY client_id
