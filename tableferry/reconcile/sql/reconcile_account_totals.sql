SELECT account_code, coalesce(sum(amount) FILTER (in_source), 0) AS source_balance,
       coalesce(sum(amount) FILTER (NOT in_source), 0) AS warehouse_balance,
       count(*) FILTER (unloaded) AS unloaded_rows, coalesce(sum(amount) FILTER (unloaded), 0) AS unloaded_amount,
       source_balance - warehouse_balance - unloaded_amount AS residual
FROM (
    SELECT *, entry_no NOT IN (SELECT entry_no FROM wh_ledger) AS unloaded
    FROM ({{tableferry.reconcile/both_ledgers}})
)
GROUP BY account_code
