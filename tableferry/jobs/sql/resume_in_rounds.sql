WITH missing AS (
    SELECT entry_no, row_number() OVER (ORDER BY entry_no) AS place, count(*) OVER () AS total
    FROM src_ledger ANTI JOIN wh_ledger USING (entry_no)
)
SELECT ((place - 1) // (SELECT (count(*) + 19) // 20 FROM src_ledger) + 1)::INT AS round_no,
       min(entry_no) AS first_key, max(entry_no) AS last_key, count(*) AS rows_appended,
       (SELECT count(*) FROM wh_ledger) + max(place) AS rows_after, max(total) - max(place) AS keys_missing
FROM missing
GROUP BY 1
