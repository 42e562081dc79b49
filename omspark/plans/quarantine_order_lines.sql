SELECT orderitemid, orderid, productid, quantity, unitprice, updatedat,
       CASE WHEN orderid IS NULL THEN 'null_orderid'
            WHEN orderid NOT IN (SELECT orderid FROM order_headers) THEN 'unknown_orderid'
            WHEN productid IS NULL THEN 'null_productid'
            WHEN productid NOT IN (SELECT productid FROM products) THEN 'unknown_productid'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unitprice IS NULL THEN 'null_unitprice'
       END AS reason
FROM cur_lines
