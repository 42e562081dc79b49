SELECT storeid, CAST(date_trunc('month', orderdate) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM fact_keyed
GROUP BY storeid, CAST(date_trunc('month', orderdate) AS DATE)
