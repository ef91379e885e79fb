, monthly AS (
    SELECT CAST(year(scheduled_date) AS SMALLINT) AS year, CAST(month(scheduled_date) AS SMALLINT) AS month_num,
           count(*) AS shipments, CAST(sum(total_weight_kg) AS DECIMAL(38, 2)) AS total_weight_kg
    FROM fact_shipments GROUP BY 1, 2
)
SELECT year, month_num, shipments, total_weight_kg,
       shipments - lag(shipments) OVER (ORDER BY year, month_num) AS shipments_change,
       CAST(total_weight_kg - lag(total_weight_kg) OVER (ORDER BY year, month_num) AS DECIMAL(38, 2)) AS weight_change
FROM monthly
ORDER BY year, month_num
