SELECT 'customers_stg' AS table_name, 'email' AS column_name, customerid AS row_id, email AS value
FROM stg_customers WHERE trim(email, ' ') = ''
UNION ALL
SELECT 'customers', 'address', customerid, address FROM customers WHERE trim(address, ' ') = ''
