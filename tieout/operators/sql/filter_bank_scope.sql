SELECT 'network' AS side, row_id, business_date, program
FROM network_feed
WHERE bin IN (SELECT bin FROM bank_bins WHERE bank = 'BankA')
UNION ALL
SELECT 'ledger', row_id, business_date, program FROM ledger_feed WHERE bank = 'BankA'
