WITH steps AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS month, visitorid, visit, bool_or(type = 'view') AS viewed,
         bool_or(type = 'add_to_cart' AND created_at >= first_view) AS carted,
         bool_or(type = 'purchase' AND created_at >= first_cart) AS purchased
  FROM (
    SELECT *, min(created_at) FILTER (type = 'add_to_cart' AND created_at >= first_view) OVER (PARTITION BY visitorid, visit) AS first_cart
    FROM (SELECT *, min(created_at) FILTER (type = 'view') OVER (PARTITION BY visitorid, visit) AS first_view FROM visit_clicks)
  ) GROUP BY visitorid, visit
)
SELECT month, count(*) AS sessions, count(*) FILTER (viewed) AS viewed, count(*) FILTER (carted) AS carted,
       count(*) FILTER (purchased) AS purchased,
       (SELECT count(*) FROM fact WHERE orderid IN (SELECT c.orderid FROM visit_clicks c JOIN steps s USING (visitorid, visit)
                                                    WHERE s.purchased AND c.type = 'purchase' AND s.month = m.month)) AS orders,
       CAST(coalesce((SELECT sum(revenue) FROM fact WHERE orderid IN (SELECT c.orderid FROM visit_clicks c JOIN steps s USING (visitorid, visit)
                                                    WHERE s.purchased AND c.type = 'purchase' AND s.month = m.month)), 0) AS DECIMAL(38, 2)) AS revenue
FROM steps m GROUP BY month
