SELECT * FROM src_ledger s
ANTI JOIN wh_ledger w ON w.voucher_no IS NOT DISTINCT FROM s.voucher_no AND w.line_no = s.line_no
