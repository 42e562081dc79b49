WITH cr AS (
  SELECT f.customerid, c.customername, sum(f.revenue) AS revenue
  FROM fact f JOIN stg_customers c ON f.customerid = c.customerid
  GROUP BY f.customerid, c.customername
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customerid) AS INTEGER) AS rank,
       customerid, customername, CAST(revenue AS DECIMAL(38, 2)) AS revenue
FROM cr WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customerid
LIMIT 10
