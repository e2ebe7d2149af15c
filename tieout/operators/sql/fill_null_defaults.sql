SELECT row_id, coalesce(batchnumber, 0) AS batchnumber, coalesce(total, 0)::DECIMAL(18,4) AS total
FROM ledger_feed
