-- uses: exact_pass_residual, filter_unbalanced_keys
SELECT r.*, count(*) OVER same_clock AS group_rows, (sum(r.total) OVER same_clock)::DECIMAL(18,2) AS group_total
FROM exact_pass_residual r
SEMI JOIN filter_unbalanced_keys k
    ON r.business_date = k.business_date AND r.program = k.program AND r.last_four IS NOT DISTINCT FROM k.last_four
    AND r.stan = k.stan
WINDOW same_clock AS (PARTITION BY r.side, r.business_date, r.program, r.last_four, r.stan, r.local_time)
