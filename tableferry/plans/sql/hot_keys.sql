SELECT table_name, column_name, key_value, count(*) AS rows_estimate,
       sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS total_rows
FROM (
    SELECT 'src_ledger' AS table_name, 'account_code' AS column_name, account_code AS key_value FROM src_ledger
    UNION ALL
    SELECT 'src_activity', 'user_name', user_name FROM src_activity
)
GROUP BY table_name, column_name, key_value
QUALIFY key_value IS NOT NULL AND 100 * rows_estimate >= total_rows
