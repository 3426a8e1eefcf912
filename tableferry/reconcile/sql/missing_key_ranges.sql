WITH marked AS (SELECT entry_no, entry_no IN (SELECT entry_no FROM wh_ledger) AS is_loaded FROM src_ledger),
numbered AS (SELECT *, count(*) FILTER (is_loaded) OVER (ORDER BY entry_no) AS run FROM marked)
SELECT min(entry_no) AS first_key, max(entry_no) AS last_key, count(*) AS missing_rows
FROM numbered
WHERE NOT is_loaded
GROUP BY run
