SELECT row_id, total, -total AS in_network_sign FROM ledger_feed
