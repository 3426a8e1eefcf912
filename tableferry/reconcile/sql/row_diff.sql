WITH changed_cells AS (SELECT * FROM ({{tableferry.reconcile/ledger_cell_pairs}}) WHERE differs),
changed_copies AS (SELECT entry_no, count(DISTINCT copy_no) AS differing FROM changed_cells GROUP BY ALL),
changed_names AS (
    SELECT entry_no, string_agg(column_name, ',' ORDER BY ordinal_position) AS listed
    FROM (SELECT DISTINCT entry_no, column_name FROM changed_cells)
    JOIN ({{tableferry.reconcile/ledger_value_columns}}) USING (column_name)
    GROUP BY ALL
)
SELECT entry_no,
       CASE WHEN held IS NULL THEN 'MISSING' WHEN in_source IS NULL THEN 'EXTRA' WHEN differing > 0 THEN 'CHANGED'
            WHEN held > 1 THEN 'REPEATED' END AS finding,
       coalesce(held, 0) AS copies, coalesce(differing, 0) AS differing_copies, coalesce(listed, '') AS changed_columns
FROM (SELECT entry_no, true AS in_source FROM src_ledger)
FULL JOIN (SELECT entry_no, count(*) AS held FROM wh_ledger GROUP BY ALL) USING (entry_no)
LEFT JOIN changed_copies USING (entry_no)
LEFT JOIN changed_names USING (entry_no)
WHERE finding IS NOT NULL
