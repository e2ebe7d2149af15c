-- uses: exact_pass_residual
SELECT business_date, program, last_four, stan,
       count(*) FILTER (side = 'network') AS network_rows,
       count(*) FILTER (side = 'ledger') AS ledger_rows,
       coalesce(sum(total) FILTER (side = 'network'), 0)::DECIMAL(18,2) AS network_sum,
       coalesce(sum(total) FILTER (side = 'ledger'), 0)::DECIMAL(18,2) AS ledger_sum,
       sum(share)::DECIMAL(18,2) AS net,
       CASE WHEN sum(share) <> 0 THEN 'open'
            WHEN count(DISTINCT side) = 1 THEN 'self_cancelled'
            ELSE 'cleared' END AS outcome
FROM exact_pass_residual
GROUP BY business_date, program, last_four, stan
