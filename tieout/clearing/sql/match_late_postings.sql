-- uses: open_items
WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY side, program, last_four, stan, local_time, total
                                 ORDER BY business_date, row_id) AS turn
    FROM open_items
)
SELECT n.row_id AS network_row_id, l.row_id AS ledger_row_id, n.business_date AS network_date,
       l.business_date AS ledger_date, (l.business_date - n.business_date)::INTEGER AS days_late, n.program, n.total
FROM queued n
JOIN queued l
    ON n.program = l.program AND n.last_four IS NOT DISTINCT FROM l.last_four AND n.stan = l.stan
    AND n.local_time = l.local_time AND n.total = l.total AND n.turn = l.turn
WHERE n.side = 'network' AND l.side = 'ledger'
