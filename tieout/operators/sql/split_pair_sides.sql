-- uses: classify_equal_total
SELECT 'network' AS side, network_row_id AS row_id, business_date, last_four, base_amount, local_time,
       network_total AS total
FROM classify_equal_total
UNION ALL
SELECT 'ledger', ledger_row_id, business_date, last_four, base_amount, local_time, ledger_total
FROM classify_equal_total
