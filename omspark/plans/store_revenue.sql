SELECT o.storeid, CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS totalrevenue
FROM fact f JOIN stg_orders o ON f.orderid = o.orderid
GROUP BY o.storeid
