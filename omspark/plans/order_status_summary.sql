SELECT statuscd, statusdesc, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(ordercount) AS BIGINT) AS lines, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM fact GROUP BY statuscd, statusdesc
