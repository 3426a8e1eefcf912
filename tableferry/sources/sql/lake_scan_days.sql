SELECT * FROM src_activity WHERE logged_time >= '2025-03-01' AND logged_time < '2025-04-01'
