SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR AS window_end,
       event_type, CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM events_raw
GROUP BY 1, 2, 3
