WITH counts AS (
  SELECT 'unique_orders_stg_orderid' AS check_name, count(*) AS failures FROM (
    SELECT orderid FROM stg_orders WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_orders_stg_statuscd', count(DISTINCT statuscd)
    FROM stg_orders WHERE statuscd NOT IN ('01', '02', '03')
  UNION ALL SELECT 'record_count_check', count(*) FROM (
    SELECT 'customers' AS t, count(*) AS n, 50 AS m FROM customers
    UNION ALL SELECT 'employees', count(*), 20 FROM employees
    UNION ALL SELECT 'orders', count(*), 1000 FROM cur_orders
    UNION ALL SELECT 'orderitems', count(*), 5000 FROM cur_lines
    UNION ALL SELECT 'products', count(*), 100 FROM products
    UNION ALL SELECT 'stores', count(*), 10 FROM stores
    UNION ALL SELECT 'suppliers', count(*), 5 FROM suppliers) WHERE n < m
  UNION ALL SELECT 'relationships_orderitems_stg_orderid', count(*) FROM stg_lines
    WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM stg_orders)
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
