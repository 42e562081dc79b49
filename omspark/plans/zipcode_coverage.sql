WITH spent AS (SELECT customerid, sum(revenue) AS revenue FROM fact GROUP BY customerid),
places AS (
  SELECT trim(split_part(c.zipcode, '-', 1), ' ') AS code, 1 AS customer, 0 AS store, s.revenue
  FROM customers c LEFT JOIN spent s ON c.customerid = s.customerid
  UNION ALL
  SELECT trim(split_part(zipcode, '-', 1), ' '), 0, 1, NULL FROM stores
)
SELECT repeat('0', greatest(0, 5 - length(code))) || code AS zipcode, CAST(sum(customer) AS BIGINT) AS customers,
       CAST(sum(store) AS BIGINT) AS stores, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM places WHERE code != '' GROUP BY 1
