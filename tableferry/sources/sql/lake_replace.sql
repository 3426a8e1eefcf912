SELECT * FROM wh_ledger
