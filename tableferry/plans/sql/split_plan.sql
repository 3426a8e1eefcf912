SELECT *, CASE WHEN split_column IS NOT NULL THEN {{tableferry.plans/split_count}} END AS num_splits
FROM (
    SELECT 'src_activity' AS table_name, count(*) AS row_count, 'log_id' AS split_column,
           coalesce(min(log_id), 0) AS lower_bound, coalesce(max(log_id), 1000000) AS upper_bound
    FROM src_activity
    UNION ALL
    SELECT 'src_ledger', count(*), 'entry_no', coalesce(min(entry_no), 0), coalesce(max(entry_no), 1000000)
    FROM src_ledger
    UNION ALL
    SELECT 'src_papers', count(*), NULL, NULL, NULL FROM src_papers
)
