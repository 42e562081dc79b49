SELECT 'customers' AS table_name, customerid AS key_value, count(*) AS n_records
FROM customers GROUP BY customerid HAVING customerid IS NULL OR count(*) > 1
UNION ALL SELECT 'stores', storeid, count(*) FROM stores
  GROUP BY storeid HAVING storeid IS NULL OR count(*) > 1
UNION ALL SELECT 'suppliers', supplierid, count(*) FROM suppliers
  GROUP BY supplierid HAVING supplierid IS NULL OR count(*) > 1
UNION ALL SELECT 'employees', employeeid, count(*) FROM employees
  GROUP BY employeeid HAVING employeeid IS NULL OR count(*) > 1
UNION ALL SELECT 'order_headers', orderid, count(*) FROM order_headers
  GROUP BY orderid HAVING orderid IS NULL OR count(*) > 1
UNION ALL SELECT 'products', productid, count(*) FROM products
  GROUP BY productid HAVING productid IS NULL OR count(*) > 1
UNION ALL SELECT 'orderitems', orderitemid, count(*) FROM orderitems
  GROUP BY orderitemid HAVING orderitemid IS NULL OR count(*) > 1
