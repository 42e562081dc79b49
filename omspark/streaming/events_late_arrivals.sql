WITH ordered AS (
  SELECT event_type, created_at, row_number() OVER () AS rn FROM events_raw
),
seen AS (
  SELECT event_type, created_at,
         max(created_at) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
  FROM ordered
),
delays AS (
  SELECT event_type,
         greatest(coalesce(epoch_us(newest_before) - epoch_us(created_at), 0), 0) AS delay_us
  FROM seen
)
SELECT event_type, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late,
       CAST(max(delay_us // 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY event_type
