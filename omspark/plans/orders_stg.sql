SELECT orderid, orderdate, customerid, storeid, statuscd, statusdesc, updatedat FROM stg_orders
