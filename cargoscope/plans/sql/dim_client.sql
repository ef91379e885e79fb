SELECT client_key, client_id, company_name, contact_name, email, phone, geography_key, valid_from,
       CAST(NULL AS DATE) AS valid_to, true AS is_current, 1 AS scd_version
FROM dim_client
