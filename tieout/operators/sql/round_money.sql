SELECT row_id, total, round_even(total, 2)::DECIMAL(18,2) AS rounded_total FROM ledger_feed
