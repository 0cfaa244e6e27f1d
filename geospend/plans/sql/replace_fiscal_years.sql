-- uses: clean_transactions, archive_standing
SELECT contract_transaction_unique_key, archive_name, fiscal_year, snapshot_date, action_date,
    federal_action_obligation, clean_uei
FROM clean_transactions JOIN archive_standing ON origin = 'load' AND path = archive_name
WHERE is_current
