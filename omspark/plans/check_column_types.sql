WITH counts AS (
  SELECT 'customers' AS table_name, 'firstname' AS column_name, count(*) AS n_records FROM customers WHERE length(firstname) > 100
  UNION ALL SELECT 'customers' AS table_name, 'lastname' AS column_name, count(*) AS n_records FROM customers WHERE length(lastname) > 100
  UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) AS n_records FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, count(*) AS n_records FROM customers WHERE length(phone) > 100
  UNION ALL SELECT 'customers' AS table_name, 'address' AS column_name, count(*) AS n_records FROM customers WHERE length(address) > 100
  UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, count(*) AS n_records FROM customers WHERE length(city) > 100
  UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, count(*) AS n_records FROM customers WHERE length(state) > 100
  UNION ALL SELECT 'customers' AS table_name, 'zipcode' AS column_name, count(*) AS n_records FROM customers WHERE length(zipcode) > 100
  UNION ALL SELECT 'stores' AS table_name, 'storename' AS column_name, count(*) AS n_records FROM stores WHERE length(storename) > 100
  UNION ALL SELECT 'stores' AS table_name, 'email' AS column_name, count(*) AS n_records FROM stores WHERE length(email) > 100
  UNION ALL SELECT 'stores' AS table_name, 'phone' AS column_name, count(*) AS n_records FROM stores WHERE length(phone) > 100
  UNION ALL SELECT 'stores' AS table_name, 'address' AS column_name, count(*) AS n_records FROM stores WHERE length(address) > 100
  UNION ALL SELECT 'stores' AS table_name, 'city' AS column_name, count(*) AS n_records FROM stores WHERE length(city) > 100
  UNION ALL SELECT 'stores' AS table_name, 'state' AS column_name, count(*) AS n_records FROM stores WHERE length(state) > 100
  UNION ALL SELECT 'stores' AS table_name, 'zipcode' AS column_name, count(*) AS n_records FROM stores WHERE length(zipcode) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'suppliername' AS column_name, count(*) AS n_records FROM suppliers WHERE length(suppliername) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'contactperson' AS column_name, count(*) AS n_records FROM suppliers WHERE length(contactperson) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'email' AS column_name, count(*) AS n_records FROM suppliers WHERE length(email) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'phone' AS column_name, count(*) AS n_records FROM suppliers WHERE length(phone) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'address' AS column_name, count(*) AS n_records FROM suppliers WHERE length(address) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'city' AS column_name, count(*) AS n_records FROM suppliers WHERE length(city) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'state' AS column_name, count(*) AS n_records FROM suppliers WHERE length(state) > 100
  UNION ALL SELECT 'suppliers' AS table_name, 'zipcode' AS column_name, count(*) AS n_records FROM suppliers WHERE length(zipcode) > 100
  UNION ALL SELECT 'employees' AS table_name, 'firstname' AS column_name, count(*) AS n_records FROM employees WHERE length(firstname) > 100
  UNION ALL SELECT 'employees' AS table_name, 'lastname' AS column_name, count(*) AS n_records FROM employees WHERE length(lastname) > 100
  UNION ALL SELECT 'employees' AS table_name, 'email' AS column_name, count(*) AS n_records FROM employees WHERE length(email) > 100
  UNION ALL SELECT 'employees' AS table_name, 'jobtitle' AS column_name, count(*) AS n_records FROM employees WHERE length(jobtitle) > 100
  UNION ALL SELECT 'employees' AS table_name, 'address' AS column_name, count(*) AS n_records FROM employees WHERE length(address) > 100
  UNION ALL SELECT 'employees' AS table_name, 'city' AS column_name, count(*) AS n_records FROM employees WHERE length(city) > 100
  UNION ALL SELECT 'employees' AS table_name, 'state' AS column_name, count(*) AS n_records FROM employees WHERE length(state) > 100
  UNION ALL SELECT 'employees' AS table_name, 'zipcode' AS column_name, count(*) AS n_records FROM employees WHERE length(zipcode) > 100
  UNION ALL SELECT 'orders' AS table_name, 'status' AS column_name, count(*) AS n_records FROM cur_orders WHERE length(status) > 100
  UNION ALL SELECT 'products' AS table_name, 'name' AS column_name, count(*) AS n_records FROM products WHERE length(name) > 100
  UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS n_records FROM products WHERE length(category) > 100
)
SELECT table_name, column_name, CAST(n_records AS BIGINT) AS n_records FROM counts WHERE n_records > 0
