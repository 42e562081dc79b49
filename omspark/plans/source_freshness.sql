WITH newest AS (
  SELECT 'customers' AS table_name, max(updatedat) AS max_loaded_at FROM customers
  UNION ALL SELECT 'stores', max(updatedat) FROM stores
  UNION ALL SELECT 'suppliers', max(updatedat) FROM suppliers
  UNION ALL SELECT 'employees', max(updatedat) FROM employees
  UNION ALL SELECT 'orders', max(updatedat) FROM order_headers
  UNION ALL SELECT 'products', max(updatedat) FROM products
  UNION ALL SELECT 'orderitems', max(updatedat) FROM orderitems
), aged AS (
  SELECT table_name, max_loaded_at,
         CAST(epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE)
           / 1000000.0 AS age_seconds
  FROM newest
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age_seconds > 259200 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM aged
