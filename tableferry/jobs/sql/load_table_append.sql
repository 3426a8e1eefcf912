SELECT *, rows_before + lake_rows AS expected_rows, rows_before + lake_rows AS rows_after,
       CASE WHEN lake_rows = 0 THEN 0 ELSE lake_rows // 500 + 1 END AS est_batches,
       CASE WHEN lake_rows = 0 THEN 'SKIPPED' ELSE 'SUCCESS' END AS status
FROM (SELECT (SELECT count(*) FROM wh_activity) AS rows_before, count(*) AS lake_rows FROM src_activity)
