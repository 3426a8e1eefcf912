SELECT column_name, ordinal_position
FROM information_schema.columns
WHERE table_name = 'src_ledger' AND column_name <> 'entry_no'
