WITH steps AS (
    SELECT event_type AS from_event, lead(event_type) OVER w AS to_event,
           (epoch_us(lead(occurred_at) OVER w) - epoch_us(occurred_at)) / 3.6e9 AS hours
    FROM (SELECT DISTINCT ON (event_id) * FROM delivery_events)
    WINDOW w AS (PARTITION BY shipment_id ORDER BY occurred_at, event_id)
)
SELECT from_event, to_event, count(*), avg(hours), median(hours), max(hours)
FROM steps WHERE hours IS NOT NULL
GROUP BY 1, 2
