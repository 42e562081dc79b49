SELECT 'customers_stg' AS model_name, count(*) AS record_count FROM stg_customers
UNION ALL SELECT 'orders_stg', count(*) FROM stg_orders
UNION ALL SELECT 'orderitems_stg', count(*) FROM stg_lines
UNION ALL SELECT 'products_stg', count(*) FROM products
UNION ALL SELECT 'orders_fact', count(*) FROM fact
UNION ALL SELECT 'profit_state1', count(*) FROM (
  SELECT f.orderdate FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
  WHERE c.state = (SELECT state FROM customers ORDER BY state COLLATE "binary" NULLS LAST LIMIT 1)
  GROUP BY f.orderdate)
UNION ALL SELECT 'profit_state2', count(*) FROM (
  SELECT f.orderdate FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
  WHERE c.state = (SELECT state FROM customers ORDER BY state COLLATE "binary" NULLS LAST
                   LIMIT 1 OFFSET 1)
  GROUP BY f.orderdate)
UNION ALL SELECT 'customerrevenue', count(*) FROM (
  SELECT f.customerid FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
  GROUP BY f.customerid)
UNION ALL SELECT 'storeperformance', count(*) FROM (
  SELECT o.storeid FROM fact f JOIN stg_orders o ON f.orderid = o.orderid
  JOIN salestargets t ON o.storeid = t.storeid GROUP BY o.storeid)
