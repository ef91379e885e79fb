SELECT overdue_category, count(*) AS invoices, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, count(DISTINCT client_id) AS clients
FROM (SELECT amount, client_id,
             CASE WHEN days_overdue IS NULL OR days_overdue <= 0 THEN 'not_overdue'
                  WHEN days_overdue <= 30 THEN '1-30' WHEN days_overdue <= 60 THEN '31-60'
                  WHEN days_overdue <= 90 THEN '61-90' ELSE 'over_90' END AS overdue_category
      FROM fact_invoices) f
GROUP BY overdue_category
