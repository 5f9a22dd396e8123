WITH sales AS (
    SELECT user_id,
           count(DISTINCT sale_id) FILTER (WHERE status = 'completed') AS completed_sales,
           count(DISTINCT sale_id) FILTER (WHERE status = 'returned') AS returns_processed,
           sum(total_amount_payable) FILTER (WHERE status = 'completed') AS total_revenue
    FROM invoices
    GROUP BY user_id
), adjustments AS (
    SELECT operator AS user_id, count(*) AS stock_adjustments_made
    FROM command_log
    WHERE action = 'stock_adjust'
    GROUP BY operator
), receipts AS (
    SELECT r.received_by AS user_id, count(DISTINCT r.grn_id) AS grns_received
    FROM (SELECT unnest(receipts) AS r FROM purchase_orders)
    GROUP BY r.received_by
)
SELECT u.user_id, u.username, u.full_name, u.role,
       CAST(coalesce(s.completed_sales, 0) AS BIGINT) AS completed_sales,
       CAST(coalesce(s.returns_processed, 0) AS BIGINT) AS returns_processed,
       CAST(s.total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       CAST(coalesce(a.stock_adjustments_made, 0) AS BIGINT) AS stock_adjustments_made,
       CAST(coalesce(r.grns_received, 0) AS BIGINT) AS grns_received,
       u.last_login AT TIME ZONE 'UTC' AS last_login, u.status AS account_status
FROM users u
LEFT JOIN sales s ON s.user_id = u.user_id
LEFT JOIN adjustments a ON a.user_id = u.user_id
LEFT JOIN receipts r ON r.user_id = u.user_id
WHERE u.status = 'active'
