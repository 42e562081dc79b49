WITH buyers AS (
  SELECT customerid, max(orderdate) AS last_order, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
  FROM fact WHERE customerid IN (SELECT customerid FROM customers)
  GROUP BY customerid
)
SELECT *,
       CAST(5 - 5 * (rank() OVER (ORDER BY last_order DESC NULLS LAST) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(5 - 5 * (rank() OVER (ORDER BY orders DESC) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(5 - 5 * (rank() OVER (ORDER BY revenue DESC NULLS LAST) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM buyers
