WITH loads AS (
    SELECT 'ledger' AS table_name, (SELECT count(*) FROM src_ledger) AS lake_rows,
           (SELECT count(*) FROM wh_ledger) AS rows_before,
           (SELECT count(*) FROM src_ledger ANTI JOIN wh_ledger USING (entry_no)) AS lacking
    UNION ALL
    SELECT 'activity', (SELECT count(*) FROM src_activity), (SELECT count(*) FROM wh_activity),
           (SELECT count(*) FROM ({{tableferry.jobs/resume_nullable_key}}))
)
SELECT table_name, force_truncate, lake_rows, rows_before, 100 * rows_before / nullif(lake_rows, 0) AS pct_before,
       CASE WHEN lake_rows = 0 THEN 'EMPTY' WHEN lake_rows = rows_before THEN 'COMPLETE'
            WHEN force_truncate THEN 'RELOAD' WHEN rows_before > lake_rows THEN 'REFUSE' ELSE 'RESUME' END AS decision,
       CASE decision WHEN 'RELOAD' THEN lake_rows WHEN 'RESUME' THEN lacking ELSE 0 END AS rows_loaded,
       CASE decision WHEN 'RELOAD' THEN 0 ELSE rows_before END + rows_loaded AS rows_after,
       CASE WHEN decision = 'REFUSE' THEN 'REFUSED' WHEN decision = 'EMPTY' OR rows_after = lake_rows THEN 'SUCCESS'
            ELSE 'PARTIAL' END AS outcome
FROM (SELECT *, unnest([false, true]) AS force_truncate FROM loads)
