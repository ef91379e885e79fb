SELECT 'client_accounts' AS table_name, count(*) AS row_count, max(client_id) AS max_id FROM client_accounts
UNION ALL SELECT 'warehouses', count(*), max(warehouse_id) FROM warehouses
UNION ALL SELECT 'employees', count(*), max(employee_id) FROM employees
UNION ALL SELECT 'vehicles', count(*), max(vehicle_id) FROM vehicles
UNION ALL SELECT 'routes', count(*), max(route_id) FROM routes
UNION ALL SELECT 'shipments', count(*), max(shipment_id) FROM shipments
UNION ALL SELECT 'shipment_items', count(*), max(item_id) FROM shipment_items
UNION ALL SELECT 'delivery_events', count(*), max(event_id) FROM delivery_events
UNION ALL SELECT 'invoices', count(*), max(invoice_id) FROM invoices
UNION ALL SELECT 'warehouse_inventory', count(*), max(inventory_id) FROM warehouse_inventory
