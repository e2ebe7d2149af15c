-- uses: report_drawdown, union_exceptions
-- The gist of every line of the four reports.
SELECT report, business_date, network_row_id, ledger_row_id, program, last_four, merchant, amount
FROM union_exceptions
UNION ALL BY NAME
SELECT 'drawdown' AS report, business_date, program, net AS amount FROM report_drawdown
