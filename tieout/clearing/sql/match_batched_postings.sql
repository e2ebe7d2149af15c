-- uses: open_items
SELECT n.row_id AS network_row_id, min(l.row_id) AS ledger_row_id, n.business_date,
       arg_min(l.batchnumber, l.row_id) AS batchnumber, n.total, count(*) AS candidates
FROM open_items n
JOIN ledger_feed l
    ON n.business_date = l.business_date AND n.program = l.program AND n.last_four IS NOT DISTINCT FROM l.last_four
    AND n.stan = right(l.stan, 6) AND n.local_time = right(l.localtransactiondate, 8)
    AND n.total = -round_even(l.total, 2)
WHERE n.side = 'network' AND l.batchnumber <> 0 AND l.total <> 0
GROUP BY ALL
