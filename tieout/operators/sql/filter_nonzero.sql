SELECT * FROM ledger_feed WHERE total IS DISTINCT FROM 0
