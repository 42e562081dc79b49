SELECT payment_method, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds
FROM payments GROUP BY payment_method
