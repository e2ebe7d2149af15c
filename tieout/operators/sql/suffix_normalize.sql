SELECT row_id, right(stan, 6) AS stan, right(localtransactiondate, 8) AS local_time FROM ledger_feed
