SELECT CAST(payment_date AT TIME ZONE 'UTC' AS DATE) AS collection_date, payment_method,
       count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_collected
FROM payments
WHERE payer_type = 'customer' AND status = 'completed'
GROUP BY ALL
ORDER BY collection_date DESC NULLS LAST, payment_method
