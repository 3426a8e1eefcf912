SELECT table_schema, table_name, CASE WHEN status = 'MISMATCH' THEN status ELSE 'MISSING' END AS issue, source_rows,
       CASE WHEN status = 'MISMATCH' THEN abs(diff) ELSE source_rows END AS rows_off,
       row_number() OVER (PARTITION BY table_schema, issue ORDER BY rows_off DESC, table_name) AS issue_rank
FROM ({{tableferry.reconcile/reconcile_source_warehouse}})
WHERE status IN ('MISMATCH', 'NOT_IN_WAREHOUSE')
