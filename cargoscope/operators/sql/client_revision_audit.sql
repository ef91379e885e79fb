SELECT r.source,
       count(*) AS revisions,
       count(*) FILTER (WHERE o.outcome = 'applied') AS applied,
       count(*) FILTER (WHERE o.outcome = 'conflict' AND o.expected_version < o.version_before) AS stale,
       count(*) FILTER (WHERE o.outcome = 'conflict' AND o.expected_version > o.version_before) AS ahead,
       count(*) FILTER (WHERE o.outcome = 'conflict' AND o.expected_version IS NULL) AS missing_version,
       count(*) FILTER (WHERE o.outcome = 'unknown_client') AS unknown_client
FROM outcomes o
JOIN account_revisions r ON r.revision_id = o.revision_id
GROUP BY r.source
