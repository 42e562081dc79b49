SELECT order_id,
       CAST(sum(CASE WHEN payment_method = 'bank_transfer' THEN amount END) AS DECIMAL(22, 2))
         AS bank_transfer_amount,
       CAST(sum(CASE WHEN payment_method = 'credit_card' THEN amount END) AS DECIMAL(22, 2))
         AS credit_card_amount,
       CAST(sum(CASE WHEN payment_method = 'gift_card' THEN amount END) AS DECIMAL(22, 2))
         AS gift_card_amount,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM payments GROUP BY order_id
