WITH RECURSIVE stored AS (
    SELECT client_id, max(version) AS version
    FROM client_accounts
    GROUP BY client_id
), ordered AS (
    SELECT r.revision_id, r.client_id, r.expected_version, s.version AS stored_version,
           row_number() OVER (PARTITION BY r.client_id
                              ORDER BY r.changed_at ASC NULLS FIRST, r.revision_id ASC NULLS FIRST) AS n
    FROM account_revisions r
    LEFT JOIN stored s ON s.client_id = r.client_id
), walk AS (
    SELECT revision_id, client_id, n, expected_version, stored_version AS version_before,
           CASE WHEN expected_version = stored_version THEN stored_version + 1 ELSE stored_version END AS version_after
    FROM ordered
    WHERE n = 1
    UNION ALL
    SELECT o.revision_id, o.client_id, o.n, o.expected_version, w.version_after,
           CASE WHEN o.expected_version = w.version_after THEN w.version_after + 1 ELSE w.version_after END
    FROM walk w
    JOIN ordered o ON o.client_id IS NOT DISTINCT FROM w.client_id AND o.n = w.n + 1
), outcomes AS (
    SELECT revision_id, client_id, expected_version, version_before, version_after,
           CASE WHEN version_before IS NULL THEN 'unknown_client'
                WHEN version_after > version_before THEN 'applied'
                ELSE 'conflict' END AS outcome
    FROM walk
)
