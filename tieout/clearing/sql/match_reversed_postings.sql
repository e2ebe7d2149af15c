-- uses: open_items, relaxed_pass_residual
SELECT n.row_id AS network_row_id, l.row_id AS ledger_row_id, n.business_date, n.total, l.total AS posted_total,
       l.group_rows AS postings, (n.base_amount = l.base_amount AND n.total <> l.total) IS TRUE AS fee_only
FROM open_items n
JOIN relaxed_pass_residual l
    ON n.business_date = l.business_date AND n.program = l.program AND n.last_four IS NOT DISTINCT FROM l.last_four
    AND n.stan = l.stan AND n.local_time = l.local_time
WHERE n.side = 'network' AND l.side = 'ledger' AND l.group_total = 0
QUALIFY l.row_id = min(l.row_id) OVER (PARTITION BY n.row_id)
