, ships AS (
    SELECT client_key, count(*) AS s, sum(declared_value_total) AS v FROM fact_shipments GROUP BY client_key
), invs AS (
    SELECT client_key, count(*) AS i, sum(amount) AS a,
           count(*) FILTER (WHERE status_name = 'paid') AS p, count(*) FILTER (WHERE status_name = 'overdue') AS o,
           sum(days_to_pay) AS d, count(days_to_pay) AS dn
    FROM fact_invoices GROUP BY client_key
), seg AS (
    SELECT dc.client_id, dc.company_name, dc.geo_city AS city, dc.geo_country AS country,
           coalesce(sum(s.s), 0) AS total_shipments,
           CAST(sum(s.v) AS DECIMAL(38, 2)) AS total_cargo_value_kzt,
           CAST(sum(i.a) AS DECIMAL(38, 2)) AS total_invoiced_kzt,
           coalesce(sum(i.i), 0) AS invoices_total,
           coalesce(sum(i.p), 0) AS invoices_paid,
           coalesce(sum(i.o), 0) AS invoices_overdue,
           CAST((2 * coalesce(sum(i.p), 0) * 1000 + sum(i.i)) // nullif(2 * sum(i.i), 0) / 10 AS DECIMAL(10, 1)) AS payment_rate_pct,
           CAST(sign(sum(i.d)) * ((2 * abs(sum(i.d)) * 10 + sum(i.dn)) // nullif(2 * sum(i.dn), 0)) / 10 AS DECIMAL(10, 1)) AS avg_days_to_pay
    FROM dim_client dc
    LEFT JOIN ships s ON s.client_key = dc.client_key
    LEFT JOIN invs i ON i.client_key = dc.client_key
    GROUP BY dc.client_id, dc.company_name, dc.geo_city, dc.geo_country
)
SELECT * FROM seg ORDER BY total_invoiced_kzt DESC NULLS LAST, client_id, company_name, city, country LIMIT 20
