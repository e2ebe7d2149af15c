-- uses: valued_network
-- Each feed's rows and unrounded sum per day, bank and program.
SELECT business_date, bank, program,
       coalesce(n.row_count, 0) AS network_rows, coalesce(l.row_count, 0) AS ledger_rows,
       coalesce(n.amount, 0)::DECIMAL(28,4) AS network_sum, coalesce(l.amount, 0)::DECIMAL(28,4) AS ledger_sum
FROM (SELECT business_date, coalesce(bank, '(unknown)') AS bank,
             CASE program WHEN 'Gamma Demo' THEN 'GammaDemo' ELSE program END AS program,
             count(*) AS row_count, sum(value) AS amount
      FROM valued_network LEFT JOIN (SELECT DISTINCT bin, bank FROM bank_bins) USING (bin)
      WHERE value IS DISTINCT FROM 0 AND valued_network.program IS NOT NULL
      GROUP BY 1, 2, 3) n
FULL JOIN (SELECT business_date, coalesce(bank, '(unknown)') AS bank, program,
                  count(*) AS row_count, sum(total) AS amount
           FROM ledger_feed
           WHERE total IS DISTINCT FROM 0 AND coalesce(batchnumber, 0) = 0 AND program IS NOT NULL
           GROUP BY 1, 2, 3) l
    USING (business_date, bank, program)
