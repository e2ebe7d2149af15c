-- uses: union_exceptions
-- One run's entries for the exception register.
SELECT business_date, report, program, last_four, stan, local_time, sum(amount)::DECIMAL(18,2) AS amount
FROM union_exceptions
GROUP BY ALL
