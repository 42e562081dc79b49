SELECT 'orders' AS table_name, 'customerid' AS column_name, customerid AS key_value,
       count(*) AS n_records
FROM cur_orders WHERE customerid IS NOT NULL
  AND customerid NOT IN (SELECT customerid FROM customers WHERE customerid IS NOT NULL)
GROUP BY customerid
UNION ALL
SELECT 'orders', 'storeid', storeid, count(*) FROM cur_orders WHERE storeid IS NOT NULL
  AND storeid NOT IN (SELECT storeid FROM stores WHERE storeid IS NOT NULL) GROUP BY storeid
UNION ALL
SELECT 'orders', 'employeeid', employeeid, count(*) FROM cur_orders WHERE employeeid IS NOT NULL
  AND employeeid NOT IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL)
GROUP BY employeeid
UNION ALL
SELECT 'employees', 'managerid', managerid, count(*) FROM employees WHERE managerid IS NOT NULL
  AND managerid NOT IN (SELECT employeeid FROM employees WHERE employeeid IS NOT NULL)
GROUP BY managerid
UNION ALL
SELECT 'products', 'supplierid', supplierid, count(*) FROM products WHERE supplierid IS NOT NULL
  AND supplierid NOT IN (SELECT supplierid FROM suppliers WHERE supplierid IS NOT NULL)
GROUP BY supplierid
UNION ALL
SELECT 'orderitems', 'orderid', orderid, count(*) FROM cur_lines WHERE orderid IS NOT NULL
  AND orderid NOT IN (SELECT orderid FROM cur_orders) GROUP BY orderid
UNION ALL
SELECT 'orderitems', 'productid', productid, count(*) FROM cur_lines WHERE productid IS NOT NULL
  AND productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
GROUP BY productid
