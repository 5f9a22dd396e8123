SELECT CAST(date_trunc('month', payment_date AT TIME ZONE 'UTC') AS DATE) AS month, payer_type, payment_method, status,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM payments
GROUP BY ALL
ORDER BY month DESC NULLS LAST, total_amount DESC NULLS LAST
