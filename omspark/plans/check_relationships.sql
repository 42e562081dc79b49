SELECT i.orderid AS from_field FROM stg_lines i
WHERE i.orderid IS NOT NULL AND i.orderid NOT IN (SELECT orderid FROM stg_orders)
