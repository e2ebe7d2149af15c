-- uses: drawdown_variance
SELECT 'merged' AS dataset, business_date, program, network_total, ledger_total, net FROM drawdown_variance
UNION ALL
SELECT 'network', business_date, program, network_total, NULL, NULL FROM drawdown_variance WHERE network_rows > 0
UNION ALL
SELECT 'ledger', business_date, program, NULL, ledger_total, NULL FROM drawdown_variance WHERE ledger_rows > 0
