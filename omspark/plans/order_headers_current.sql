SELECT orderid, orderdate, customerid, storeid, employeeid, status, updatedat FROM cur_orders
