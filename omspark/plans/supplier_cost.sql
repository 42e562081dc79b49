SELECT l.supplierid, s.suppliername, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.linecost) AS DECIMAL(31, 2)) AS cost
FROM fact_lines l LEFT JOIN suppliers s ON l.supplierid = s.supplierid
GROUP BY l.supplierid, s.suppliername
