WITH counted AS (
    SELECT *, upper(trim(coalesce(currency, 'KZT'), ' ')) AS money FROM invoices WHERE status IS DISTINCT FROM 'cancelled'
),
moves AS (
    SELECT client_id, money, CAST(date_trunc('month', issued_at) AS DATE) AS month, amount AS invoiced, 0 AS paid FROM counted WHERE issued_at IS NOT NULL
    UNION ALL
    SELECT client_id, money, CAST(date_trunc('month', paid_at) AS DATE), 0, amount FROM counted WHERE paid_at IS NOT NULL
),
monthly AS (SELECT client_id, money, month, sum(invoiced) AS invoiced, sum(paid) AS paid FROM moves GROUP BY 1, 2, 3)
SELECT client_id, money, month,
       coalesce(sum(invoiced - paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), invoiced, paid,
       sum(invoiced - paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM monthly
WINDOW w AS (PARTITION BY client_id, money ORDER BY month)
