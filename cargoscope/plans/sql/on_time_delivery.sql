SELECT CAST(year(scheduled_date) AS SMALLINT) AS year, CAST(month(scheduled_date) AS SMALLINT) AS month_num,
       count(*) FILTER (WHERE route_key IS NOT NULL AND estimated_hours IS NOT NULL
                        AND days_in_transit <= ceil(estimated_hours / 24)) AS on_time,
       count(*) FILTER (WHERE route_key IS NOT NULL AND estimated_hours IS NOT NULL
                        AND days_in_transit > ceil(estimated_hours / 24)) AS late,
       count(*) FILTER (WHERE route_key IS NULL OR estimated_hours IS NULL) AS unknown
FROM fact_shipments
WHERE days_in_transit IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
