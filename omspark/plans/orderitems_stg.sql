SELECT orderitemid, orderid, quantity, unitprice, productid, totalprice, updatedat FROM stg_lines
