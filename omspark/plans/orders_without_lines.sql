SELECT orderid, orderdate, customerid, storeid, status FROM cur_orders o
WHERE NOT EXISTS (SELECT 1 FROM orderitems i WHERE i.orderid = o.orderid)
