-- uses: classify_equal_total, match_cascade
SELECT side, row_id, partner_row_id, business_date, program, last_four, stan, total
FROM (SELECT 'network' AS side, network_row_id AS row_id, ledger_row_id AS partner_row_id FROM classify_equal_total
      UNION ALL
      SELECT 'ledger', ledger_row_id, network_row_id FROM classify_equal_total)
JOIN match_cascade USING (side, row_id)
WHERE is_duplicate
