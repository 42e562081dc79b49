SELECT orderitemid, orderid, productid, quantity, unitprice, updatedat FROM cur_lines
