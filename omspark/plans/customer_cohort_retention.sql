WITH dated AS (
  SELECT o.orderid, o.customerid, date_trunc('month', o.orderdate)::DATE AS month, f.revenue
  FROM cur_orders o LEFT JOIN fact f ON o.orderid = f.orderid
  WHERE o.customerid IS NOT NULL AND o.orderdate IS NOT NULL
),
firsts AS (SELECT customerid, min(month) AS cohort FROM dated GROUP BY customerid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customerid) AS customers,
       count(DISTINCT customerid) / any_value(cohort_size) AS retention,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM dated JOIN firsts USING (customerid) JOIN sizes USING (cohort)
GROUP BY cohort, month
