-- uses: report_fees
SELECT network_program, coalesce(acquirernetworkid, '(unknown)') AS acquirer,
       CASE WHEN least(network_total, ledger_total) > 0 OR greatest(network_total, ledger_total) < 0
                THEN 'opposite_sign'
            WHEN fee = 0 THEN 'no_network_fee'
            WHEN abs(ledger_total) = round_even(amount, 2) THEN 'fee_not_posted'
            ELSE 'fee_differs' END AS cause,
       count(*) AS pair_count, count(DISTINCT network_row_id) AS settlements,
       sum(network_total + ledger_total)::DECIMAL(18,2) AS difference
FROM report_fees
GROUP BY ALL
