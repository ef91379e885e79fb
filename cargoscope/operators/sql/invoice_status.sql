SELECT invoice_id, CAST(issued_at + INTERVAL 30 DAY AS DATE) AS due_at_derived,
       CASE WHEN status = 'cancelled' THEN 'cancelled'
            WHEN paid_at IS NOT NULL THEN 'paid'
            WHEN issued_at + INTERVAL 30 DAY < DATE '2026-06-01' THEN 'overdue'
            ELSE 'unpaid' END AS derived_status,
       (CASE WHEN status = 'cancelled' THEN 'cancelled'
             WHEN paid_at IS NOT NULL THEN 'paid'
             WHEN issued_at + INTERVAL 30 DAY < DATE '2026-06-01' THEN 'overdue'
             ELSE 'unpaid' END) IS DISTINCT FROM status AS changed
FROM invoices
