SELECT customerid, CAST(count(*) AS BIGINT) AS orders, min(orderdate) AS first_order,
       max(orderdate) AS last_order
FROM cur_orders WHERE customerid IS NOT NULL GROUP BY customerid
