SELECT (SELECT count(*) FROM wh_ledger) AS rows_before, EXISTS (FROM wh_ledger) AS truncated, count(*) AS lake_rows,
       CASE WHEN lake_rows = 0 THEN 0 ELSE 2 * (lake_rows // 10000 + 1) END AS est_batches, count(*) AS rows_after,
       count(DISTINCT entry_no) AS distinct_keys, coalesce(sum(amount), 0) AS amount_total,
       CASE WHEN lake_rows = 0 THEN 'SKIPPED' ELSE 'SUCCESS' END AS status
FROM src_ledger
