WITH valid AS (
    SELECT warehouse_id, stored_at, removed_at
    FROM warehouse_inventory
    WHERE removed_at IS NULL OR removed_at >= stored_at
), moves AS (
    SELECT warehouse_id, CAST(stored_at AS DATE) AS day, 1 AS received, 0 AS removed FROM valid
    UNION ALL
    SELECT warehouse_id, CAST(removed_at AS DATE) AS day, 0 AS received, 1 AS removed FROM valid WHERE removed_at IS NOT NULL
), daily AS (
    SELECT warehouse_id, day, sum(received) AS received, sum(removed) AS removed
    FROM moves
    GROUP BY warehouse_id, day
)
SELECT warehouse_id, day, CAST(received AS BIGINT) AS received, CAST(removed AS BIGINT) AS removed,
       CAST(sum(received - removed) OVER (PARTITION BY warehouse_id ORDER BY day ASC NULLS FIRST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_hand
FROM daily
