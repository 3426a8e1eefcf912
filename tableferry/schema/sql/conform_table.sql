WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN strlen(voucher_no) > 70 THEN 'voucher_no' END,
        CASE WHEN strlen(account_code) > 66 THEN 'account_code' END,
        CASE WHEN branch_no NOT BETWEEN -128 AND 127 THEN 'branch_no' END,
        CASE WHEN strlen(currency) > 53 THEN 'currency' END,
        CASE WHEN strlen(narration) > 450 THEN 'narration' END
    ) AS bad
    FROM src_ledger
)
SELECT * EXCLUDE (bad) REPLACE (
           CASE WHEN bad = '' THEN date_trunc('second', created_at) ELSE created_at END AS created_at,
           CASE WHEN bad = '' THEN date_trunc('second', updated_at) ELSE updated_at END AS updated_at
       ),
       bad = '' AS accepted, bad AS bad_columns
FROM checked
