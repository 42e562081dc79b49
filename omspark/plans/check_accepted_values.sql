SELECT statuscd AS value_field, count(*) AS n_records FROM stg_orders
WHERE statuscd IS NOT NULL AND statuscd NOT IN ('01', '02', '03')
GROUP BY statuscd
