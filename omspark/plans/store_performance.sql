SELECT o.storeid, CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS actualsales,
       CAST(sum(t.salestarget) AS BIGINT) AS targetsales
FROM fact f
JOIN stg_orders o ON f.orderid = o.orderid
JOIN salestargets t ON o.storeid = t.storeid
GROUP BY o.storeid
