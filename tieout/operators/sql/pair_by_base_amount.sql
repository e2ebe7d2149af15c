-- uses: match_cascade
SELECT n.row_id AS network_row_id, l.row_id AS ledger_row_id,
       coalesce(n.business_date, l.business_date) AS business_date,
       CASE WHEN l.row_id IS NULL THEN 'network_only'
            WHEN n.row_id IS NULL THEN 'ledger_only'
            WHEN n.total = l.total THEN 'equal'
            ELSE 'fee_mismatch' END AS kind,
       coalesce(n.last_four, l.last_four) AS last_four, coalesce(n.base_amount, l.base_amount) AS base_amount,
       coalesce(n.local_time, l.local_time) AS local_time, n.total AS network_total, l.total AS ledger_total
FROM (SELECT * FROM match_cascade WHERE side = 'network') n
FULL JOIN (SELECT * FROM match_cascade WHERE side = 'ledger') l
    ON n.business_date = l.business_date AND n.last_four IS NOT DISTINCT FROM l.last_four
    AND n.base_amount = l.base_amount AND n.local_time = l.local_time
