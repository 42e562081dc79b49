WITH looks AS (
  SELECT DISTINCT visitorid, visit, productid FROM visit_clicks
  WHERE productid IS NOT NULL AND type IN ('view', 'click')
), carts AS (
  SELECT DISTINCT visitorid, visit, productid, true AS carted FROM visit_clicks WHERE type = 'add_to_cart'
), buys AS (
  SELECT DISTINCT c.visitorid, c.visit, l.productid, true AS bought
  FROM visit_clicks c JOIN fact_lines l ON c.orderid = l.orderid WHERE c.type = 'purchase'
)
SELECT k.productid, p.name, count(*) AS looked, count(carted) AS carted, count(bought) AS bought,
       count(bought) / count(*) AS conversion
FROM looks k LEFT JOIN carts USING (visitorid, visit, productid) LEFT JOIN buys USING (visitorid, visit, productid)
LEFT JOIN products p ON p.productid = k.productid
GROUP BY k.productid, p.name
