SELECT user_id, username, full_name, role, last_login AT TIME ZONE 'UTC' AS last_login,
       CAST(DATE '2026-07-01' - CAST(last_login AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_since_login,
       status
FROM users
WHERE status = 'active'
  AND (last_login IS NULL OR last_login AT TIME ZONE 'UTC' < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY)
ORDER BY days_since_login DESC NULLS FIRST, user_id
