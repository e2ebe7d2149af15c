-- uses: open_items
SELECT n.row_id AS network_row_id, l.row_id AS ledger_row_id, business_date,
       abs(n.seconds - l.seconds) AS seconds_apart, abs(n.total - l.total)::DECIMAL(18,2) AS amount_apart,
       (row_number() OVER (PARTITION BY n.row_id ORDER BY seconds_apart, amount_apart, l.row_id))::INTEGER AS choice
FROM open_items n JOIN open_items l USING (business_date, last_four)
WHERE n.side = 'network' AND l.side = 'ledger' AND seconds_apart <= 120 AND amount_apart <= 0.05
