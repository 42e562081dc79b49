SELECT c.customerid, c.customername, CAST(count(i.orderid) AS BIGINT) AS no_of_orders,
       CAST(sum(i.quantity * i.unitprice) AS DECIMAL(31, 2)) AS revenue
FROM stg_customers c
JOIN cur_orders o ON c.customerid = o.customerid
JOIN cur_lines i ON o.orderid = i.orderid
GROUP BY c.customerid, c.customername
ORDER BY revenue DESC NULLS FIRST, c.customerid
