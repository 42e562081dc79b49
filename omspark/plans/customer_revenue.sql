SELECT f.customerid, c.customername, CAST(sum(f.ordercount) AS BIGINT) AS ordercount,
       CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS revenue
FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
GROUP BY f.customerid, c.customername
