WITH RECURSIVE walk(employeeid, ancestorid, depth) AS (
  SELECT employeeid, managerid, 1 FROM employees
  WHERE managerid IS NOT NULL AND managerid <> employeeid
  UNION ALL
  SELECT w.employeeid, e.managerid, w.depth + 1
  FROM walk w JOIN employees e ON w.ancestorid = e.employeeid
  WHERE e.managerid IS NOT NULL AND e.managerid <> e.employeeid
    AND w.ancestorid <> w.employeeid
    AND w.depth < (SELECT count(*) FROM employees)
),
chain AS (SELECT DISTINCT employeeid, ancestorid FROM walk WHERE ancestorid <> employeeid),
own AS (
  SELECT e.employeeid, count(f.orderid) AS own_orders, coalesce(sum(f.revenue), 0) AS own_revenue
  FROM employees e LEFT JOIN fact_keyed f ON f.employeeid = e.employeeid
  GROUP BY e.employeeid
)
SELECT o.employeeid, CAST(o.own_orders AS BIGINT) AS own_orders,
       CAST(o.own_revenue AS DECIMAL(38, 2)) AS own_revenue,
       CAST(o.own_orders + coalesce((SELECT sum(d.own_orders) FROM chain c JOIN own d
              ON c.employeeid = d.employeeid WHERE c.ancestorid = o.employeeid), 0) AS BIGINT)
         AS team_orders,
       CAST(o.own_revenue + coalesce((SELECT sum(d.own_revenue) FROM chain c JOIN own d
              ON c.employeeid = d.employeeid WHERE c.ancestorid = o.employeeid), 0)
            AS DECIMAL(38, 2)) AS team_revenue
FROM own o
