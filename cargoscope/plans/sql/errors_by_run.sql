, rejected AS (
    SELECT 'dwh.dim_client' AS target_table,
           CASE WHEN g.city IS NULL THEN 'P0001' ELSE '22001' END AS error_code
    FROM client_accounts c
    LEFT JOIN geo g ON g.city = coalesce(c.city, 'Almaty') AND g.country = c.country
    WHERE g.city IS NULL OR length(c.company_name) > 200 OR length(c.contact_name) > 100
       OR length(c.email) > 150 OR length(c.phone) > 20
    UNION ALL
    SELECT 'dwh.dim_vehicle', 'P0001' FROM vehicles WHERE type NOT IN ('truck', 'van', 'motorcycle', 'trailer')
    UNION ALL
    SELECT 'dwh.dim_employee',
           CASE WHEN role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker') THEN 'P0001' ELSE '22001' END
    FROM employees
    WHERE role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker') OR length(first_name || ' ' || last_name) > 200
    UNION ALL
    SELECT 'dwh.fact_shipments',
           CASE WHEN coalesce(m.n, 0) = 0 THEN 'P0002' WHEN m.n > 1 THEN 'P0003'
                WHEN s.status NOT IN ('pending', 'in_transit', 'delivered', 'cancelled', 'returned') THEN 'P0002'
                WHEN s.scheduled_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'P0002'
                ELSE '23503' END
    FROM shipments s
    LEFT JOIN (SELECT client_id, count(*) AS n FROM dim_client GROUP BY client_id) m ON m.client_id = s.client_id
    WHERE s.shipment_id NOT IN (SELECT shipment_id FROM fact_shipments)
    UNION ALL
    SELECT 'dwh.fact_invoices',
           CASE WHEN coalesce(m.n, 0) = 0 THEN 'P0002' WHEN m.n > 1 THEN 'P0003'
                WHEN v.status NOT IN ('unpaid', 'paid', 'overdue', 'cancelled') THEN 'P0002'
                WHEN v.issued_at NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'P0002'
                ELSE 'P0001' END
    FROM invoices v
    LEFT JOIN (SELECT client_id, count(*) AS n FROM dim_client GROUP BY client_id) m ON m.client_id = v.client_id
    WHERE v.invoice_id NOT IN (SELECT invoice_id FROM fact_invoices)
    UNION ALL
    SELECT 'dwh.bridge_shipment_employees',
           CASE WHEN b.shipment_id NOT IN (SELECT shipment_id FROM fact_shipments)
                  OR b.role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker') THEN 'P0001'
                ELSE '23503' END
    FROM (SELECT DISTINCT d.shipment_id, d.employee_id, e.role
          FROM delivery_events d JOIN employees e ON e.employee_id = d.employee_id) b
    WHERE b.shipment_id NOT IN (SELECT shipment_id FROM fact_shipments)
       OR b.role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
       OR b.employee_id NOT IN (SELECT employee_id FROM dim_employee)
)
SELECT target_table, error_code, count(*) AS error_count FROM rejected GROUP BY target_table, error_code
