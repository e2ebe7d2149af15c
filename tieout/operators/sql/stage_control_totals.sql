-- uses: feed_days, normalized_rows, exact_pass_residual, relaxed_pass_residual, match_cascade
SELECT business_date, stage,
       count(*) FILTER (side = 'network') AS network_rows,
       count(*) FILTER (side = 'ledger') AS ledger_rows,
       coalesce(sum(total) FILTER (side = 'network'), 0)::DECIMAL(18,2) AS network_total,
       coalesce(sum(total) FILTER (side = 'ledger'), 0)::DECIMAL(18,2) AS ledger_total,
       (network_total - ledger_total)::DECIMAL(18,2) AS net
FROM (SELECT business_date,
             unnest(['normalized', 'unkeyed', 'after_exact', 'after_relaxed', 'after_reversals']) AS stage
      FROM feed_days)
LEFT JOIN (
    SELECT 'normalized' AS stage, business_date, side, total FROM normalized_rows
    UNION ALL SELECT 'unkeyed', business_date, side, total FROM normalized_rows WHERE NOT keyed
    UNION ALL SELECT 'after_exact', business_date, side, total FROM exact_pass_residual
    UNION ALL SELECT 'after_relaxed', business_date, side, total FROM relaxed_pass_residual
    UNION ALL SELECT 'after_reversals', business_date, side, total FROM match_cascade
) USING (business_date, stage)
GROUP BY business_date, stage
