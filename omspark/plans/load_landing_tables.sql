SELECT 'customers' AS table_name, count(*) AS record_count FROM customers
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'orders', count(*) FROM cur_orders
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orderitems', count(*) FROM cur_lines
