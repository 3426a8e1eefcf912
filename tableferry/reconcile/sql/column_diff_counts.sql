SELECT column_name, count(copy_no) AS compared, count(*) FILTER (differs) AS differing,
       count(*) FILTER (differs AND in_warehouse IS NULL) AS null_in_warehouse,
       count(*) FILTER (differs AND at_source IS NULL) AS null_in_source,
       count(*) FILTER (differs AND NOT was_edited) AS unexplained
FROM ({{tableferry.reconcile/ledger_value_columns}})
LEFT JOIN ({{tableferry.reconcile/ledger_cell_pairs}}) USING (column_name)
GROUP BY ALL
