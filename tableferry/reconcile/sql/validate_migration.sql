SELECT *, source_rows = warehouse_rows AS is_valid, abs(source_rows - warehouse_rows) AS difference
FROM (
    SELECT 'ledger' AS table_name, (SELECT count(*) FROM src_ledger) AS source_rows,
           (SELECT count(*) FROM wh_ledger) AS warehouse_rows
    UNION ALL
    SELECT 'activity', (SELECT count(*) FROM src_activity), (SELECT count(*) FROM wh_activity)
)
