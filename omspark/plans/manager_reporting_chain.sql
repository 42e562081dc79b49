WITH RECURSIVE walk(employeeid, ancestorid, depth) AS (
  SELECT employeeid, managerid, 1 FROM employees
  WHERE managerid IS NOT NULL AND managerid <> employeeid
  UNION ALL
  SELECT w.employeeid, e.managerid, w.depth + 1
  FROM walk w JOIN employees e ON w.ancestorid = e.employeeid
  WHERE e.managerid IS NOT NULL AND e.managerid <> e.employeeid
    AND w.ancestorid <> w.employeeid
    AND w.depth < (SELECT count(*) FROM employees)
)
SELECT employeeid, ancestorid, CAST(min(depth) AS INTEGER) AS depth
FROM walk WHERE ancestorid <> employeeid
GROUP BY employeeid, ancestorid
