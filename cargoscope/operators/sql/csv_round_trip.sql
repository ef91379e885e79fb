SELECT client_id, company_name, contact_name, email, phone, address, city, country, created_at, updated_at, version
FROM client_accounts
