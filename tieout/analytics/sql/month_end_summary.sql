SELECT month_start, ['program', 'bank', NULL, 'month'][grouping(bank, program) + 1] AS grain, bank, program,
       count(*) AS postings, count(DISTINCT card) AS cards,
       round_even(coalesce(sum(purchases), 0), 2)::DECIMAL(18,2) AS purchases,
       round_even(coalesce(sum(refunds), 0), 2)::DECIMAL(18,2) AS refunds,
       round_even(coalesce(sum(fees), 0), 2)::DECIMAL(18,2) AS fees,
       round_even(coalesce(sum(interchange), 0), 2)::DECIMAL(18,2) AS interchange,
       round_even(sum(total), 2)::DECIMAL(18,2) AS total
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month_start, coalesce(bank, '(unknown)') AS bank,
           coalesce(program, '(unknown)') AS program, purchases, refunds, total,
           if(last_four IS NULL, NULL, [coalesce(program, '(unknown)'), last_four]) AS card,
           nullif(regexp_extract(pin_debi_assoc_fees, '^-?[0-9]{1,13}(\.[0-9]{1,4})?$'), '')::DECIMAL(18,4) AS fees,
           nullif(regexp_extract(interchange, '^-?[0-9]{1,13}(\.[0-9]{1,4})?$'), '')::DECIMAL(18,4) AS interchange
    FROM ledger_feed
    WHERE total <> 0 AND coalesce(batchnumber, 0) = 0
)
GROUP BY month_start, ROLLUP (bank, program)
