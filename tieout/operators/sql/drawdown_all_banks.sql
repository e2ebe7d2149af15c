-- uses: drawdown_sums
SELECT business_date, bank, program,
       round_even(network_sum, 2)::DECIMAL(18,2) AS network_total,
       round_even(ledger_sum, 2)::DECIMAL(18,2) AS ledger_total,
       round_even(network_sum + ledger_sum, 2)::DECIMAL(18,2) AS net
FROM drawdown_sums
