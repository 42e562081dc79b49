SELECT orderid, orderdate, revenue, cost, CAST(cost - revenue AS DECIMAL(32, 2)) AS loss
FROM fact WHERE cost > revenue
