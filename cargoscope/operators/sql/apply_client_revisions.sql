WITH last AS (
    SELECT client_id, count(*) AS k,
           arg_max(struct_pack(company_name, contact_name, email, phone, address, city, country), (changed_at, revision_id)) AS r
    FROM account_revisions GROUP BY client_id
)
SELECT c.client_id,
       CASE WHEN l.k IS NULL THEN c.company_name ELSE l.r.company_name END AS company_name,
       CASE WHEN l.k IS NULL THEN c.contact_name ELSE l.r.contact_name END AS contact_name,
       CASE WHEN l.k IS NULL THEN c.email ELSE l.r.email END AS email,
       CASE WHEN l.k IS NULL THEN c.phone ELSE l.r.phone END AS phone,
       CASE WHEN l.k IS NULL THEN c.address ELSE l.r.address END AS address,
       CASE WHEN l.k IS NULL THEN c.city ELSE l.r.city END AS city,
       CASE WHEN l.k IS NULL THEN c.country ELSE l.r.country END AS country,
       c.created_at,
       CASE WHEN l.k IS NULL THEN c.updated_at ELSE TIMESTAMP '2026-06-01 00:00:00' END AS updated_at,
       CAST(c.version + coalesce(l.k, 0) AS INTEGER) AS version
FROM client_accounts c LEFT JOIN last l ON l.client_id = c.client_id
