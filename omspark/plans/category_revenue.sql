SELECT category, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(totalprice) AS DECIMAL(31, 2)) AS revenue,
       CAST(sum(linecost) AS DECIMAL(31, 2)) AS cost
FROM fact_lines GROUP BY category
