-- uses: drawdown_sums
SELECT * EXCLUDE (bank) FROM drawdown_sums WHERE bank = 'BankA'
