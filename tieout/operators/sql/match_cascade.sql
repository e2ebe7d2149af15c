-- uses: relaxed_pass_residual
SELECT side, row_id, business_date, program, last_four, stan, local_time, merchant, base_amount, total,
       row_id <> first_row_id AS is_duplicate
FROM relaxed_pass_residual
WHERE side = 'network' OR group_total <> 0
