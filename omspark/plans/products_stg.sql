SELECT productid, name, category, retailprice, supplierprice, supplierid, updatedat FROM products
