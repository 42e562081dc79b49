SELECT orderdate, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38, 2)) AS total_cost
FROM fact GROUP BY orderdate
