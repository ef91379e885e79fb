SELECT CASE grouping(year, quarter, month_num, day_of_month) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
            WHEN 7 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month_num, day_of_month, count(*) AS shipments
FROM (SELECT CAST(year(scheduled_date) AS SMALLINT) AS year, CAST(quarter(scheduled_date) AS SMALLINT) AS quarter,
             CAST(month(scheduled_date) AS SMALLINT) AS month_num, CAST(day(scheduled_date) AS SMALLINT) AS day_of_month
      FROM fact_shipments) f
GROUP BY ROLLUP (year, quarter, month_num, day_of_month)
