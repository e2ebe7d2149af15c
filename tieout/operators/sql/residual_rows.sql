-- uses: exact_pass_residual
SELECT side, row_id, business_date, program, last_four, stan, local_time, total FROM exact_pass_residual
