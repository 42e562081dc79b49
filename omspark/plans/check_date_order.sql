SELECT order_id FROM online_orders WHERE order_date > ship_date
