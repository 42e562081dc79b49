SELECT f.employeeid, e.jobtitle, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(f.revenue) AS DECIMAL(38, 2)) AS revenue
FROM fact_keyed f LEFT JOIN employees e ON f.employeeid = e.employeeid
WHERE f.employeeid IS NOT NULL
GROUP BY f.employeeid, e.jobtitle
