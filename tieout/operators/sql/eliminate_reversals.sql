-- uses: relaxed_pass_residual
SELECT row_id, business_date, program, last_four, stan, local_time, total, group_rows, group_total,
       group_total = 0 AS eliminated
FROM relaxed_pass_residual
WHERE side = 'ledger'
