SELECT 'customers' AS table_name, 'address' AS column_name, customerid AS row_id
FROM customers WHERE address IS NULL
UNION ALL
SELECT 'orders_stg', 'orderid', orderid FROM stg_orders WHERE orderid IS NULL
