-- uses: drawdown_variance
SELECT business_date, program, network_total, ledger_total, net FROM drawdown_variance
