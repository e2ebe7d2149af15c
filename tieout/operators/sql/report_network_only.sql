-- uses: classify_network_only, pair_by_merchant, shown_network
SELECT s.business_date, s.row_id, reason, s.* EXCLUDE (business_date, row_id)
FROM (SELECT network_row_id, 'unmatched' AS reason FROM classify_network_only
      UNION ALL
      SELECT network_row_id, 'merchant_mismatch' FROM pair_by_merchant)
JOIN shown_network s ON s.row_id = network_row_id
