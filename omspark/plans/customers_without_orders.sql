SELECT customerid, customername FROM stg_customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customerid = c.customerid)
