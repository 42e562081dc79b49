-- Staged models and the order fact over the raw extracts, as shared CTEs.
-- Written join-first with window deduplication, independently of the Spark plans.
cur_orders AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY updatedat DESC) = 1
),
cur_lines AS (
  SELECT * FROM orderitems
  QUALIFY row_number() OVER (PARTITION BY orderitemid ORDER BY updatedat) = 1
),
stg_customers AS (
  SELECT *, concat(coalesce(firstname, ''), ' ', coalesce(lastname, '')) AS customername
  FROM customers
),
stg_orders AS (
  SELECT orderid, orderdate, customerid, storeid, status AS statuscd,
         CASE status WHEN '01' THEN 'In Progress' WHEN '02' THEN 'Completed'
                     WHEN '03' THEN 'Cancelled' END AS statusdesc,
         updatedat, employeeid
  FROM cur_orders
),
stg_lines AS (
  SELECT orderitemid, orderid, quantity, unitprice, productid,
         CAST(quantity * unitprice AS DECIMAL(21, 2)) AS totalprice, updatedat
  FROM cur_lines
),
fact_lines AS (
  SELECT i.*, p.name, p.category, p.retailprice, p.supplierprice, p.supplierid,
         CAST(i.quantity * p.supplierprice AS DECIMAL(21, 2)) AS linecost
  FROM stg_lines i
  JOIN products p ON i.productid = p.productid
  WHERE i.orderid IN (SELECT orderid FROM cur_orders)
),
fact_keyed AS (
  SELECT o.orderid, o.orderdate, o.customerid, o.statuscd, o.statusdesc, o.updatedat,
         count(i.orderid) AS ordercount,
         CAST(sum(i.totalprice) AS DECIMAL(31, 2)) AS revenue,
         CAST(sum(i.quantity * p.supplierprice) AS DECIMAL(31, 2)) AS cost,
         o.storeid, o.employeeid
  FROM stg_orders o
  JOIN stg_lines i ON o.orderid = i.orderid
  JOIN products p ON i.productid = p.productid
  GROUP BY o.orderid, o.orderdate, o.customerid, o.statuscd, o.statusdesc, o.updatedat,
           o.storeid, o.employeeid
),
fact AS (
  SELECT orderid, orderdate, customerid, statuscd, statusdesc, updatedat,
         ordercount, revenue, cost
  FROM fact_keyed
),
one_click AS (
  SELECT *, trim(lower(event_type), ' ') AS type FROM web_clicks
  QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY created_at) = 1
),
visit_clicks AS (
  SELECT *, sum(opens) OVER (PARTITION BY visitorid ORDER BY created_at, click_id) AS visit
  FROM (
    SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY visitorid ORDER BY created_at, click_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM one_click
  )
)
