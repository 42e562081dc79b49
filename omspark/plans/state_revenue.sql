SELECT c.state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customerid) AS BIGINT) AS customers,
       CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(f.cost) AS DECIMAL(38, 2)) AS cost
FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
GROUP BY c.state
