SELECT l.orderitemid, l.orderid, o.orderdate, o.statuscd, o.statusdesc, o.customerid,
       c.customername, c.state, o.storeid, s.storename, l.productid, l.name, l.category,
       l.quantity, l.unitprice, l.totalprice, l.linecost
FROM fact_lines l
JOIN stg_orders o ON l.orderid = o.orderid
LEFT JOIN stg_customers c ON o.customerid = c.customerid
LEFT JOIN stores s ON o.storeid = s.storeid
