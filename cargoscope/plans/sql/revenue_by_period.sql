SELECT CASE grouping(year, quarter, month_num) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month_num, count(*) AS invoices, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT CAST(year(issued_at) AS SMALLINT) AS year, CAST(quarter(issued_at) AS SMALLINT) AS quarter,
             CAST(month(issued_at) AS SMALLINT) AS month_num, amount FROM fact_invoices) f
GROUP BY ROLLUP (year, quarter, month_num)
