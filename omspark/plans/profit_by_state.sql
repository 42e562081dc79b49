SELECT f.orderdate, CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(sum(f.cost) AS DECIMAL(38, 2)) AS total_cost
FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
WHERE c.state = (SELECT state FROM customers WHERE state IS NOT NULL ORDER BY customerid LIMIT 1)
GROUP BY f.orderdate
