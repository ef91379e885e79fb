SELECT invoice_id AS invoice_fact_id, invoice_id, shipment_id, client_key,
       CAST(strftime(issued_at, '%Y%m%d') AS INTEGER) AS issued_date_key,
       CAST(strftime(due_at, '%Y%m%d') AS INTEGER) AS due_date_key,
       CASE WHEN paid_at BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN CAST(strftime(paid_at, '%Y%m%d') AS INTEGER) END AS paid_date_key,
       CAST(status_key AS BIGINT) AS status_key, amount,
       CAST(days_to_pay AS INTEGER) AS days_to_pay, CAST(days_overdue AS INTEGER) AS days_overdue
FROM fact_invoices
