-- The rows the warehouse build accepts, stated over the operational tables:
-- geography pairs and their keys, first-version clients, the source-keyed dimensions and both facts.
WITH geo_pairs AS (
    SELECT DISTINCT city, country FROM (
        SELECT city, country FROM client_accounts
        UNION ALL SELECT city, country FROM warehouses
        UNION ALL SELECT origin_city, 'Kazakhstan' FROM routes
        UNION ALL SELECT dest_city, 'Kazakhstan' FROM routes
    ) p
    WHERE city IS NOT NULL AND country IS NOT NULL
),
geo AS (
    SELECT row_number() OVER (ORDER BY city, country) AS geography_key, city, country FROM geo_pairs
),
client_keyed AS (
    SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, version NULLS FIRST, created_at NULLS FIRST,
               company_name NULLS FIRST, contact_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
               address NULLS FIRST, city NULLS FIRST, country NULLS FIRST, updated_at NULLS FIRST) AS client_key, *
    FROM client_accounts
),
dim_client AS (
    SELECT c.client_key, c.client_id, c.company_name, c.contact_name, c.email, c.phone, g.geography_key,
           CAST(c.created_at AS DATE) AS valid_from, g.city AS geo_city, g.country AS geo_country
    FROM client_keyed c
    JOIN geo g ON g.city = coalesce(c.city, 'Almaty') AND g.country = c.country
    WHERE coalesce(length(c.company_name) <= 200, true) AND coalesce(length(c.contact_name) <= 100, true)
      AND coalesce(length(c.email) <= 150, true) AND coalesce(length(c.phone) <= 20, true)
),
client_one AS (
    SELECT client_id, min(client_key) AS client_key FROM dim_client GROUP BY client_id HAVING count(*) = 1
),
dim_vehicle AS (
    SELECT v.*, CASE v.type WHEN 'truck' THEN 1 WHEN 'van' THEN 2 WHEN 'motorcycle' THEN 3 WHEN 'trailer' THEN 4 END AS vehicle_type_key
    FROM vehicles v WHERE v.type IN ('truck', 'van', 'motorcycle', 'trailer')
),
dim_employee AS (
    SELECT e.*, e.first_name || ' ' || e.last_name AS full_name
    FROM employees e
    WHERE e.role IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
      AND length(e.first_name || ' ' || e.last_name) <= 200
),
dim_warehouse AS (
    SELECT w.*, g.geography_key FROM warehouses w JOIN geo g ON g.city = w.city AND g.country = w.country
),
dim_route AS (
    SELECT r.*, o.geography_key AS origin_geography_key, d.geography_key AS dest_geography_key
    FROM routes r
    JOIN geo o ON o.city = r.origin_city AND o.country = 'Kazakhstan'
    JOIN geo d ON d.city = r.dest_city AND d.country = 'Kazakhstan'
),
item_measures AS (
    SELECT shipment_id, count(*) AS item_count, sum(declared_value) AS declared_value_total
    FROM shipment_items GROUP BY shipment_id
),
fact_shipments AS (
    SELECT s.shipment_id, s.client_id, o.client_key, s.vehicle_id AS vehicle_key, s.route_id AS route_key,
           s.origin_warehouse, s.dest_warehouse, s.status AS status_name, s.scheduled_date,
           CAST(s.delivered_at AS DATE) AS delivered_date, s.total_weight_kg, s.total_volume_m3,
           coalesce(i.item_count, 0) AS item_count, i.declared_value_total, r.distance_km, r.estimated_hours,
           CAST(s.delivered_at AS DATE) - s.scheduled_date AS days_in_transit,
           CASE s.status WHEN 'pending' THEN 1 WHEN 'in_transit' THEN 2 WHEN 'delivered' THEN 3
                WHEN 'cancelled' THEN 4 WHEN 'returned' THEN 5 END AS status_key
    FROM shipments s
    JOIN client_one o ON o.client_id = s.client_id
    LEFT JOIN item_measures i ON i.shipment_id = s.shipment_id
    LEFT JOIN dim_route r ON r.route_id = s.route_id
    WHERE s.status IN ('pending', 'in_transit', 'delivered', 'cancelled', 'returned')
      AND s.scheduled_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
      AND (s.vehicle_id IS NULL OR s.vehicle_id IN (SELECT vehicle_id FROM dim_vehicle))
      AND (s.route_id IS NULL OR s.route_id IN (SELECT route_id FROM dim_route))
      AND (s.origin_warehouse IS NULL OR s.origin_warehouse IN (SELECT warehouse_id FROM dim_warehouse))
      AND (s.dest_warehouse IS NULL OR s.dest_warehouse IN (SELECT warehouse_id FROM dim_warehouse))
),
fact_invoices AS (
    SELECT v.invoice_id, v.shipment_id, v.client_id, o.client_key, v.amount, v.status AS status_name,
           v.issued_at, v.due_at, v.paid_at, v.paid_at - v.issued_at AS days_to_pay,
           CASE WHEN v.status IN ('unpaid', 'overdue') THEN greatest(0, DATE '2026-06-01' - v.due_at) ELSE 0 END AS days_overdue,
           CASE v.status WHEN 'unpaid' THEN 6 WHEN 'paid' THEN 7 WHEN 'overdue' THEN 8 WHEN 'cancelled' THEN 9 END AS status_key
    FROM invoices v
    JOIN client_one o ON o.client_id = v.client_id
    WHERE v.status IN ('unpaid', 'paid', 'overdue', 'cancelled')
      AND v.issued_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
      AND v.due_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
)
