SELECT * FROM src_ledger ANTI JOIN wh_ledger USING (entry_no)
WHERE (SELECT count(*) FROM src_ledger) <> (SELECT count(*) FROM wh_ledger)
