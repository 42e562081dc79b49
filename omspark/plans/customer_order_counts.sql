SELECT c.customerid, c.customername, CAST(count(o.orderid) AS BIGINT) AS no_of_orders
FROM stg_customers c JOIN cur_orders o ON c.customerid = o.customerid
GROUP BY c.customerid, c.customername
ORDER BY no_of_orders DESC, c.customerid
