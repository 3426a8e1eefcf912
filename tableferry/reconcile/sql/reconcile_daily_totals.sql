SELECT posting_date, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS warehouse_rows,
       coalesce(sum(amount) FILTER (in_source), 0) AS source_amount,
       coalesce(sum(amount) FILTER (NOT in_source), 0) AS warehouse_amount,
       CASE WHEN source_rows = 0 THEN 'EXTRA' WHEN warehouse_rows = 0 THEN 'MISSING_DATA'
            WHEN source_rows <> warehouse_rows THEN 'COUNT_DIFFERS'
            WHEN source_amount <> warehouse_amount THEN 'AMOUNT_DIFFERS' ELSE 'MATCH' END AS status
FROM ({{tableferry.reconcile/both_ledgers}})
GROUP BY posting_date
