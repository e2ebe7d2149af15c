-- uses: matchable_rows, net_exact_key
SELECT r.*,
       min(r.row_id) OVER (PARTITION BY r.side, r.business_date, r.program, r.last_four, r.stan) AS first_row_id
FROM matchable_rows r
SEMI JOIN net_exact_key k
    ON r.business_date = k.business_date AND r.program = k.program AND r.last_four IS NOT DISTINCT FROM k.last_four
    AND r.stan = k.stan AND r.local_time = k.local_time AND r.total = k.total
