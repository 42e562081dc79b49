WITH versions AS (
  SELECT DISTINCT orderid, updatedat AS valid_from, orderdate, customerid, storeid, employeeid,
         status
  FROM order_headers
)
SELECT orderid, valid_from,
       lead(valid_from) OVER (PARTITION BY orderid ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY orderid ORDER BY valid_from) IS NULL AS is_current,
       orderdate, customerid, storeid, employeeid, status
FROM versions
