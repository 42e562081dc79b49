WITH paid AS (
  SELECT order_id, sum(amount) AS paid, count(*) AS payments FROM payments GROUP BY order_id
)
SELECT coalesce(f.orderid, p.order_id) AS order_id, f.revenue,
       CAST(p.paid AS DECIMAL(22, 2)) AS paid, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(p.paid - f.revenue AS DECIMAL(32, 2)) AS difference
FROM fact f FULL OUTER JOIN paid p ON f.orderid = p.order_id
