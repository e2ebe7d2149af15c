SELECT row_id, business_date, bank, tranlog_id, program, last_four, right(stan, 6) AS stan,
       right(localtransactiondate, 8) AS local_time, merchant,
       abs(purchases + refunds)::DECIMAL(18,4) AS base_amount, (-round_even(total, 2))::DECIMAL(18,2) AS total
FROM ledger_feed
WHERE ledger_feed.total <> 0 AND coalesce(batchnumber, 0) = 0
