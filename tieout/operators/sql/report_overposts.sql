-- uses: classify_ledger_only, pair_by_merchant, duplicate_postings, shown_ledger
SELECT s.business_date, s.row_id, reason, s.* EXCLUDE (business_date, row_id)
FROM (SELECT ledger_row_id, 'unmatched' AS reason FROM classify_ledger_only
      UNION ALL
      SELECT ledger_row_id, 'merchant_mismatch' FROM pair_by_merchant
      UNION ALL
      SELECT row_id, 'duplicate' FROM duplicate_postings WHERE side = 'ledger')
JOIN shown_ledger s ON s.row_id = ledger_row_id
