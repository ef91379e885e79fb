SELECT CAST(k AS BIGINT) AS status_key, domain, status_name
FROM (VALUES (1, 'shipment', 'pending'), (2, 'shipment', 'in_transit'), (3, 'shipment', 'delivered'),
             (4, 'shipment', 'cancelled'), (5, 'shipment', 'returned'), (6, 'invoice', 'unpaid'),
             (7, 'invoice', 'paid'), (8, 'invoice', 'overdue'), (9, 'invoice', 'cancelled')) t(k, domain, status_name)
