, active AS (
    SELECT DISTINCT grain, CAST(date_trunc(grain, scheduled_date) AS DATE) AS period_start, client_id
    FROM fact_shipments CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) g(grain)
),
periods AS (
    SELECT grain, period_start, lag(period_start) OVER (PARTITION BY grain ORDER BY period_start) AS previous
    FROM (SELECT DISTINCT grain, period_start FROM active)
),
first_seen AS (SELECT grain, client_id, min(period_start) AS since FROM active GROUP BY 1, 2),
present AS (
    SELECT p.grain, p.period_start, count(*) AS active_clients,
           count(*) FILTER (WHERE f.since = p.period_start) AS new_clients,
           count(*) FILTER (WHERE f.since < p.period_start AND b.client_id IS NULL) AS regained_clients
    FROM periods p
    JOIN active a ON a.grain = p.grain AND a.period_start = p.period_start
    JOIN first_seen f ON f.grain = a.grain AND f.client_id = a.client_id
    LEFT JOIN active b ON b.grain = p.grain AND b.period_start = p.previous AND b.client_id = a.client_id
    GROUP BY 1, 2
),
gone AS (
    SELECT p.grain, p.period_start, count(*) AS lost_clients
    FROM periods p
    JOIN active b ON b.grain = p.grain AND b.period_start = p.previous
    LEFT JOIN active a ON a.grain = p.grain AND a.period_start = p.period_start AND a.client_id = b.client_id
    WHERE a.client_id IS NULL
    GROUP BY 1, 2
)
SELECT grain, period_start, active_clients, new_clients, regained_clients, coalesce(lost_clients, 0)
FROM present LEFT JOIN gone USING (grain, period_start)
