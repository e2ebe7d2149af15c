-- uses: matchable_rows
SELECT network_program, ledger_program, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY network_program) AS link_share,
       count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY network_program) AS suggested
FROM (SELECT any_value(program) FILTER (side = 'network') AS network_program,
             any_value(program) FILTER (side = 'ledger') AS ledger_program
      FROM matchable_rows
      WHERE last_four IS NOT NULL
      GROUP BY business_date, last_four, stan, local_time, total
      HAVING count(*) = 2 AND count(DISTINCT side) = 2)
GROUP BY network_program, ledger_program
QUALIFY network_program <> ledger_program
