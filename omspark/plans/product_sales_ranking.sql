WITH per_product AS (
  SELECT productid, sum(quantity) AS units, sum(totalprice) AS revenue
  FROM fact_lines GROUP BY productid
)
SELECT CAST(row_number() OVER (ORDER BY pp.units DESC NULLS LAST, pp.productid) AS INTEGER) AS rank,
       pp.productid, p.name, CAST(pp.units AS BIGINT) AS units,
       CAST(pp.revenue AS DECIMAL(31, 2)) AS revenue
FROM per_product pp JOIN products p ON pp.productid = p.productid
ORDER BY pp.units DESC NULLS LAST, pp.productid
LIMIT 20
