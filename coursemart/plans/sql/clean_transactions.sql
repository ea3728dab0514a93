-- uses: checked_transactions
SELECT * EXCLUDE (bad_fields) FROM checked_transactions WHERE bad_fields = ''
