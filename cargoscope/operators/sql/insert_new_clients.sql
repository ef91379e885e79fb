SELECT client_id, company_name, contact_name, email, phone, address, city, country, created_at, updated_at, version
FROM client_accounts
UNION ALL
SELECT client_id, company_name, contact_name, email, phone, address, city, country, changed_at AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at, 1 AS version
FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.client_id ORDER BY r.changed_at, r.revision_id) AS rn
    FROM account_revisions r
    WHERE r.client_id NOT IN (SELECT client_id FROM client_accounts)
) f
WHERE rn = 1
