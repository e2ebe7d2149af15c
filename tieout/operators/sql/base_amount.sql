SELECT row_id, purchases, refunds, abs(purchases + refunds)::DECIMAL(18,4) AS base_amount FROM ledger_feed
