WITH counts AS (
  SELECT 'customers' AS table_name, count(*) AS record_count, 50 AS expected_count FROM customers
  UNION ALL SELECT 'employees', count(*), 20 FROM employees
  UNION ALL SELECT 'orders', count(*), 1000 FROM cur_orders
  UNION ALL SELECT 'orderitems', count(*), 5000 FROM cur_lines
  UNION ALL SELECT 'products', count(*), 100 FROM products
  UNION ALL SELECT 'stores', count(*), 10 FROM stores
  UNION ALL SELECT 'suppliers', count(*), 5 FROM suppliers
)
SELECT table_name, CAST(record_count AS BIGINT) AS record_count,
       CAST(expected_count AS BIGINT) AS expected_count
FROM counts WHERE record_count < expected_count
