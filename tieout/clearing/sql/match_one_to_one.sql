-- uses: matchable_rows
SELECT max(row_id) FILTER (side = 'network') AS network_row_id,
       max(row_id) FILTER (side = 'ledger') AS ledger_row_id,
       business_date, if(count(*) = 2, 'matched', max(side) || '_only') AS status, total
FROM (SELECT *, row_number() OVER (PARTITION BY side, business_date, program, last_four, stan, local_time, total
                                   ORDER BY row_id) AS turn
      FROM matchable_rows)
GROUP BY business_date, program, last_four, stan, local_time, total, turn
