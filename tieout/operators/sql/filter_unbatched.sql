SELECT * FROM ledger_feed WHERE coalesce(batchnumber, 0) = 0
