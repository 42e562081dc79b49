WITH items AS (SELECT DISTINCT orderid, productid FROM fact_lines),
sold AS (SELECT productid, count(*) AS n FROM items GROUP BY productid),
pairs AS (
  SELECT a.productid, b.productid AS other_productid, count(*) AS orders
  FROM items a JOIN items b ON a.orderid = b.orderid AND a.productid < b.productid
  GROUP BY a.productid, b.productid HAVING count(*) >= 10
)
SELECT q.*, a.n AS product_orders, b.n AS other_orders,
       q.orders * CAST((SELECT count(DISTINCT orderid) FROM items) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs q JOIN sold a ON a.productid = q.productid JOIN sold b ON b.productid = q.other_productid
