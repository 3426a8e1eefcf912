SELECT CASE WHEN (SELECT count(*) FROM src_ledger) > 1000 THEN posting_date END AS lake_day, count(*) AS row_count,
       min(entry_no) AS first_key, max(entry_no) AS last_key, coalesce(sum(amount), 0) AS amount_total
FROM src_ledger
GROUP BY 1
