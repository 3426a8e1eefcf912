SELECT table_name, 'success' AS status, 1 AS attempts, n AS source_rows, n AS lake_rows, n AS warehouse_rows,
       split_column, CASE WHEN n > 1000 THEN dated END AS day_column,
       CASE WHEN n > 1000 THEN day_count ELSE 0 END AS lake_days
FROM (
    SELECT 'src_activity' AS table_name, count(*) AS n, 'log_id' AS split_column, 'logged_time' AS dated,
           count(DISTINCT logged_time::DATE) AS day_count
    FROM src_activity
    UNION ALL
    SELECT 'src_ledger', count(*), 'entry_no', 'posting_date', count(DISTINCT posting_date) FROM src_ledger
    UNION ALL
    SELECT 'src_papers', count(*), NULL, 'filed_on', count(DISTINCT filed_on::DATE) FROM src_papers
)
