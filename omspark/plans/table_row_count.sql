SELECT 'customers' AS table_name, count(*) AS record_count FROM customers
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'orderitems', count(*) FROM orderitems
UNION ALL SELECT 'salestargets', count(*) FROM salestargets
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'online_orders', count(*) FROM online_orders
UNION ALL SELECT 'events_raw', count(*) FROM events_raw
UNION ALL SELECT 'city_temperature', count(*) FROM city_temperature
