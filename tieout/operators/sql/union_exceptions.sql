-- uses: report_network_only, report_overposts, report_fees
SELECT business_date, 'network_only' AS report, reason, row_id AS network_row_id, NULL::BIGINT AS ledger_row_id,
       program, lastfour AS last_four, stan, locdatetime AS local_time, caname AS merchant, network_total AS amount
FROM report_network_only
UNION ALL
SELECT business_date, 'overposts', reason, NULL, row_id,
       program, last_four, stan, localtransactiondate, merchant, ledger_total
FROM report_overposts
UNION ALL
SELECT business_date, 'fees', 'fee_mismatch', network_row_id, ledger_row_id,
       network_program, lastfour, network_stan, locdatetime, caname, (network_total + ledger_total)::DECIMAL(18,2)
FROM report_fees
