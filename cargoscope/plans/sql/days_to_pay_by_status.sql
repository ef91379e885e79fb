SELECT status_name, count(*) AS invoices, count(days_to_pay) AS paid_invoices, avg(days_to_pay) AS avg_days_to_pay
FROM fact_invoices
GROUP BY status_name
