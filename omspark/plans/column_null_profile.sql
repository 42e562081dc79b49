WITH profile AS (
  SELECT 'customers' AS table_name, 'customerid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customerid IS NULL) AS nulls, 0 AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'firstname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE firstname IS NULL) AS nulls, count(*) FILTER (WHERE trim(firstname, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'lastname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lastname IS NULL) AS nulls, count(*) FILTER (WHERE trim(lastname, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE trim(email, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS nulls, count(*) FILTER (WHERE trim(phone, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) FILTER (WHERE trim(address, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE trim(city, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE trim(state, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'zipcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(zipcode, ' ') = '') AS blanks FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM customers
  UNION ALL SELECT 'stores' AS table_name, 'storeid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE storeid IS NULL) AS nulls, 0 AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'storename' AS column_name, count(*) AS rows, count(*) FILTER (WHERE storename IS NULL) AS nulls, count(*) FILTER (WHERE trim(storename, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE trim(email, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS nulls, count(*) FILTER (WHERE trim(phone, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) FILTER (WHERE trim(address, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE trim(city, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE trim(state, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'zipcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(zipcode, ' ') = '') AS blanks FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM stores
  UNION ALL SELECT 'suppliers' AS table_name, 'supplierid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplierid IS NULL) AS nulls, 0 AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'suppliername' AS column_name, count(*) AS rows, count(*) FILTER (WHERE suppliername IS NULL) AS nulls, count(*) FILTER (WHERE trim(suppliername, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'contactperson' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contactperson IS NULL) AS nulls, count(*) FILTER (WHERE trim(contactperson, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE trim(email, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS nulls, count(*) FILTER (WHERE trim(phone, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) FILTER (WHERE trim(address, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE trim(city, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE trim(state, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'zipcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(zipcode, ' ') = '') AS blanks FROM suppliers
  UNION ALL SELECT 'suppliers' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM suppliers
  UNION ALL SELECT 'employees' AS table_name, 'employeeid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE employeeid IS NULL) AS nulls, 0 AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'firstname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE firstname IS NULL) AS nulls, count(*) FILTER (WHERE trim(firstname, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'lastname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lastname IS NULL) AS nulls, count(*) FILTER (WHERE trim(lastname, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE trim(email, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'jobtitle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE jobtitle IS NULL) AS nulls, count(*) FILTER (WHERE trim(jobtitle, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'hiredate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hiredate IS NULL) AS nulls, 0 AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'managerid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE managerid IS NULL) AS nulls, 0 AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) FILTER (WHERE trim(address, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE trim(city, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE trim(state, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'zipcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(zipcode, ' ') = '') AS blanks FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM employees
  UNION ALL SELECT 'products' AS table_name, 'productid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE productid IS NULL) AS nulls, 0 AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE trim(name, ' ') = '') AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE trim(category, ' ') = '') AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'retailprice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE retailprice IS NULL) AS nulls, 0 AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'supplierprice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplierprice IS NULL) AS nulls, 0 AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'supplierid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE supplierid IS NULL) AS nulls, 0 AS blanks FROM products
  UNION ALL SELECT 'products' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM products
  UNION ALL SELECT 'order_headers' AS table_name, 'orderid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE orderid IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'orderdate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE orderdate IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'customerid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customerid IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'storeid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE storeid IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'employeeid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE employeeid IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE trim(status, ' ') = '') AS blanks FROM order_headers
  UNION ALL SELECT 'order_headers' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM order_headers
  UNION ALL SELECT 'orderitems' AS table_name, 'orderitemid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE orderitemid IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'orderitems' AS table_name, 'orderid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE orderid IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'orderitems' AS table_name, 'productid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE productid IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'orderitems' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'orderitems' AS table_name, 'unitprice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unitprice IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'orderitems' AS table_name, 'updatedat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updatedat IS NULL) AS nulls, 0 AS blanks FROM orderitems
  UNION ALL SELECT 'salestargets' AS table_name, 'storeid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE storeid IS NULL) AS nulls, 0 AS blanks FROM salestargets
  UNION ALL SELECT 'salestargets' AS table_name, 'salestarget' AS column_name, count(*) AS rows, count(*) FILTER (WHERE salestarget IS NULL) AS nulls, 0 AS blanks FROM salestargets
  UNION ALL SELECT 'payments' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, 0 AS blanks FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_method IS NULL) AS nulls, count(*) FILTER (WHERE trim(payment_method, ' ') = '') AS blanks FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS nulls, 0 AS blanks FROM payments
  UNION ALL SELECT 'online_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, 0 AS blanks FROM online_orders
  UNION ALL SELECT 'online_orders' AS table_name, 'order_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS nulls, 0 AS blanks FROM online_orders
  UNION ALL SELECT 'online_orders' AS table_name, 'ship_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ship_date IS NULL) AS nulls, 0 AS blanks FROM online_orders
  UNION ALL SELECT 'events_raw' AS table_name, 'event_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_id IS NULL) AS nulls, 0 AS blanks FROM events_raw
  UNION ALL SELECT 'events_raw' AS table_name, 'event_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_type IS NULL) AS nulls, count(*) FILTER (WHERE trim(event_type, ' ') = '') AS blanks FROM events_raw
  UNION ALL SELECT 'events_raw' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls, 0 AS blanks FROM events_raw
  UNION ALL SELECT 'city_temperature' AS table_name, 'zipcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(zipcode, ' ') = '') AS blanks FROM city_temperature
  UNION ALL SELECT 'city_temperature' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE trim(city, ' ') = '') AS blanks FROM city_temperature
  UNION ALL SELECT 'city_temperature' AS table_name, 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS nulls, 0 AS blanks FROM city_temperature
  UNION ALL SELECT 'city_temperature' AS table_name, 'avg_tmp_fahrenheit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avg_tmp_fahrenheit IS NULL) AS nulls, 0 AS blanks FROM city_temperature
)
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(blanks AS BIGINT) AS blanks FROM profile
