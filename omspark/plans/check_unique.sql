SELECT 'order_headers' AS table_name, 'orderid' AS column_name, orderid AS unique_field,
       count(*) AS n_records
FROM order_headers WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1
UNION ALL
SELECT 'orderitems', 'orderitemid', orderitemid, count(*)
FROM orderitems WHERE orderitemid IS NOT NULL GROUP BY orderitemid HAVING count(*) > 1
