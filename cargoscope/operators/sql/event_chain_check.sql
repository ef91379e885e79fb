WITH ev AS (
    SELECT DISTINCT event_id, shipment_id, event_type, occurred_at FROM delivery_events
), observed AS (
    SELECT shipment_id, list(event_type ORDER BY occurred_at, event_id) AS observed FROM ev GROUP BY shipment_id
), chains AS (
    SELECT * FROM (VALUES
        ('pending', ['created']),
        ('in_transit', ['created', 'picked_up', 'arrived_warehouse', 'departed_warehouse', 'out_for_delivery']),
        ('delivered', ['created', 'picked_up', 'arrived_warehouse', 'departed_warehouse', 'out_for_delivery', 'delivered']),
        ('cancelled', ['created', 'cancelled']),
        ('returned', ['created', 'picked_up', 'out_for_delivery', 'failed_attempt', 'returned'])
    ) t(status, expected)
)
SELECT s.shipment_id, s.status, coalesce(o.observed, CAST([] AS VARCHAR[])) AS observed, c.expected,
       coalesce(coalesce(o.observed, CAST([] AS VARCHAR[])) = c.expected, false) AS matches
FROM shipments s
LEFT JOIN observed o ON o.shipment_id = s.shipment_id
LEFT JOIN chains c ON c.status = s.status
