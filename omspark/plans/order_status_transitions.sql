WITH versions AS (
  SELECT DISTINCT orderid, updatedat, status FROM order_headers
),
steps AS (
  SELECT lag(status) OVER (PARTITION BY orderid ORDER BY updatedat) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY orderid ORDER BY updatedat) AS version
  FROM versions
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM steps WHERE version > 1
GROUP BY from_status, to_status
