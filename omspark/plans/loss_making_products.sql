SELECT p.productid, p.name, p.retailprice, p.supplierprice,
       CAST(p.retailprice - p.supplierprice AS DECIMAL(11, 2)) AS margin,
       CAST(coalesce((SELECT sum(l.quantity) FROM fact_lines l WHERE l.productid = p.productid), 0)
            AS BIGINT) AS units_sold
FROM products p
WHERE p.supplierprice > p.retailprice
