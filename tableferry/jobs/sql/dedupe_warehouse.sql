SELECT *, count(*) OVER (PARTITION BY entry_no) - 1 AS copies_removed
FROM wh_ledger
QUALIFY row_number() OVER (
    PARTITION BY entry_no ORDER BY migrated_at DESC, {{tableferry.jobs/greatest_ledger_row_first}}
) = 1
