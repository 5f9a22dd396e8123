SELECT a.log_id, a."timestamp" AT TIME ZONE 'UTC' AS "timestamp", a.user_id, u.username, u.role AS user_role,
       a.action, a.entity, a.entity_id, a.old_values, a.new_values, a.ip_address
FROM audit_logs a
LEFT JOIN users u ON u.user_id = a.user_id
ORDER BY a."timestamp" DESC NULLS LAST, a.log_id DESC
