SELECT orderid FROM fact WHERE revenue < 0
