-- uses: exact_pass_residual
SELECT side, row_id, business_date, program, last_four, stan, local_time, total, first_row_id,
       row_id <> first_row_id AS is_duplicate
FROM exact_pass_residual
