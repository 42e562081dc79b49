WITH months AS (
  SELECT DISTINCT date_trunc('month', orderdate)::DATE AS month FROM order_headers WHERE orderdate IS NOT NULL
),
closing_orders AS (
  SELECT m.month, h.orderid, h.orderdate, h.status
  FROM months m JOIN order_headers h ON h.updatedat < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, h.orderid ORDER BY h.updatedat DESC) = 1
),
closing AS (
  SELECT o.month, o.orderid, o.status, sum(i.totalprice) AS revenue
  FROM closing_orders o
  JOIN stg_lines i ON o.orderid = i.orderid AND i.updatedat < o.month + INTERVAL 1 MONTH
  JOIN products p ON i.productid = p.productid
  WHERE date_trunc('month', o.orderdate) = o.month
  GROUP BY o.month, o.orderid, o.status
),
then_ AS (
  SELECT month, count(*) AS orders, count(*) FILTER (status = '03') AS cancelled, sum(revenue) AS revenue
  FROM closing GROUP BY month
),
now_ AS (
  SELECT date_trunc('month', orderdate)::DATE AS month, count(*) AS orders,
         count(*) FILTER (statuscd = '03') AS cancelled, sum(revenue) AS revenue
  FROM fact WHERE orderdate IS NOT NULL GROUP BY 1
)
SELECT month, coalesce(t.orders, 0) AS closing_orders, coalesce(n.orders, 0) AS present_orders,
       coalesce(t.cancelled, 0) AS closing_cancelled, coalesce(n.cancelled, 0) AS present_cancelled,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(38, 2)) AS closing_revenue,
       CAST(coalesce(n.revenue, 0) AS DECIMAL(38, 2)) AS present_revenue,
       CAST(coalesce(n.revenue, 0) - coalesce(t.revenue, 0) AS DECIMAL(38, 2)) AS restated
FROM then_ t FULL JOIN now_ n USING (month)
