voucher_no DESC, line_no DESC, account_code DESC, branch_no DESC, due_on DESC, posting_date DESC, amount DESC,
currency DESC, fx_rate DESC, is_posted DESC, narration DESC, created_at DESC, updated_at DESC, migrated_at DESC,
source_schema DESC
