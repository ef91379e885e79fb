SELECT revision_id, client_id, outcome,
       CAST(version_before AS INTEGER) AS version_before, CAST(version_after AS INTEGER) AS version_after
FROM outcomes
