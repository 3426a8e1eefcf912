SELECT entry_no, count(*) AS referring_rows,
       CASE WHEN entry_no IN (SELECT entry_no FROM src_ledger) THEN 'NOT_LOADED' ELSE 'NOT_IN_SOURCE' END AS cause
FROM wh_activity ANTI JOIN wh_ledger USING (entry_no)
WHERE entry_no IS NOT NULL
GROUP BY entry_no
