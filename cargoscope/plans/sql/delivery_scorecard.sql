, periods AS (
    SELECT grain, CAST(date_trunc(grain, scheduled_date) AS DATE) AS period_start, count(*) AS shipments,
           CAST(sum(total_weight_kg) AS DECIMAL(38, 2)) AS total_weight_kg,
           count(*) FILTER (WHERE days_in_transit <= ceil(estimated_hours / 24)) AS on_time,
           count(*) FILTER (WHERE days_in_transit > ceil(estimated_hours / 24)) AS late,
           count(*) FILTER (WHERE days_in_transit IS NOT NULL AND estimated_hours IS NULL) AS unknown
    FROM fact_shipments CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) g(grain)
    GROUP BY 1, 2
)
SELECT *, shipments - lag(shipments) OVER w, total_weight_kg - lag(total_weight_kg) OVER w
FROM periods
WINDOW w AS (PARTITION BY grain ORDER BY period_start)
