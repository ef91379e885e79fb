WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, employee_id, occurred_at
    FROM delivery_events
), prior AS (
    SELECT employee_id, occurred_at,
           max(occurred_at) OVER (ORDER BY event_id ASC NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM events
), late AS (
    SELECT employee_id, occurred_at, (epoch_us(latest_before) - epoch_us(occurred_at)) / 3600000000.0 AS delay_hours
    FROM prior
    WHERE occurred_at < latest_before
)
SELECT CAST(occurred_at AS DATE) AS day, employee_id, count(*) AS late_events,
       avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours
FROM late
GROUP BY CAST(occurred_at AS DATE), employee_id
