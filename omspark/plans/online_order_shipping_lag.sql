SELECT CAST(ship_date - order_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS orders
FROM online_orders WHERE ship_date IS NOT NULL GROUP BY 1
