WITH latest AS (
    SELECT client_id, arg_max(company_name, version) AS company_name, arg_max(city, version) AS city
    FROM (SELECT DISTINCT client_id, version, company_name, city FROM client_accounts) a
    GROUP BY client_id
), ships AS (
    SELECT client_id, count(*) AS n, sum(total_weight_kg) AS w, count(total_weight_kg) AS wn FROM shipments GROUP BY client_id
), invs AS (
    SELECT client_id, sum(amount) AS a FROM invoices GROUP BY client_id
)
SELECT l.client_id, l.company_name, l.city, s.n AS total_shipments,
       CAST(s.w AS DECIMAL(38, 2)) AS total_weight_kg,
       CAST(i.a AS DECIMAL(38, 2)) AS total_invoiced_kzt,
       CAST(sign(s.w) * ((2 * CAST(abs(s.w) * 100 AS HUGEINT) + s.wn) // nullif(2 * s.wn, 0)) / 100 AS DECIMAL(14, 2)) AS avg_weight_per_shipment
FROM latest l JOIN ships s ON s.client_id = l.client_id LEFT JOIN invs i ON i.client_id = l.client_id
ORDER BY total_shipments DESC, l.client_id
LIMIT 10
