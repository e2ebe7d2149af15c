-- uses: matchable_rows
SELECT business_date, program, last_four, stan, local_time, total,
       count(*) FILTER (side = 'network') AS network_rows,
       count(*) FILTER (side = 'ledger') AS ledger_rows,
       coalesce(sum(total) FILTER (side = 'network'), 0)::DECIMAL(18,2) AS network_sum,
       coalesce(sum(total) FILTER (side = 'ledger'), 0)::DECIMAL(18,2) AS ledger_sum,
       sum(share)::DECIMAL(18,2) AS net
FROM matchable_rows
GROUP BY business_date, program, last_four, stan, local_time, total
