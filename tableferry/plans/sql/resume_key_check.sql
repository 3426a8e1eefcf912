WITH candidates(table_name, key_columns) AS (
    VALUES ('src_ledger', 'entry_no'), ('src_ledger', 'voucher_no'), ('src_ledger', 'voucher_no,line_no'),
           ('src_activity', 'log_id'), ('src_activity', 'log_id,logged_time')
),
key_values AS (
    SELECT 'entry_no' AS key_columns, entry_no IS NULL AS has_null, count(*) AS copies
    FROM src_ledger GROUP BY entry_no
    UNION ALL
    SELECT 'voucher_no', voucher_no IS NULL, count(*) FROM src_ledger GROUP BY voucher_no
    UNION ALL
    SELECT 'voucher_no,line_no', voucher_no IS NULL OR line_no IS NULL, count(*)
    FROM src_ledger GROUP BY voucher_no, line_no
    UNION ALL
    SELECT 'log_id', log_id IS NULL, count(*) FROM src_activity GROUP BY log_id
    UNION ALL
    SELECT 'log_id,logged_time', log_id IS NULL OR logged_time IS NULL, count(*)
    FROM src_activity GROUP BY log_id, logged_time
)
SELECT table_name, key_columns, coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_rows,
       count(*) FILTER (NOT has_null) AS distinct_keys,
       count(*) FILTER (NOT has_null AND copies > 1) AS repeated_keys,
       coalesce(max(copies) FILTER (NOT has_null), 0) AS max_copies,
       null_rows = 0 AND repeated_keys = 0 AS is_safe
FROM candidates LEFT JOIN key_values USING (key_columns)
GROUP BY table_name, key_columns
