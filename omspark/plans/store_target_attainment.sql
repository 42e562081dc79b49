WITH per_store AS (
  SELECT o.storeid, sum(f.revenue) AS revenue
  FROM fact f JOIN stg_orders o ON f.orderid = o.orderid
  GROUP BY o.storeid
)
SELECT t.storeid, CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 2)) AS actualsales, t.salestarget,
       CASE WHEN t.salestarget <> 0
            THEN CAST(coalesce(p.revenue, 0) AS DOUBLE) / CAST(t.salestarget AS DOUBLE) END
         AS attainment
FROM salestargets t LEFT JOIN per_store p ON t.storeid = p.storeid
