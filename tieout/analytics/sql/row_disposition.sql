-- uses: normalized_rows, exact_pass_residual, relaxed_pass_residual, match_cascade, union_exceptions
SELECT side, row_id, f.business_date,
       CASE WHEN n.keyed IS NULL THEN if_dropped
            WHEN NOT n.keyed THEN 'unkeyed'
            WHEN n.total IS NULL THEN 'null_total'
            WHEN e.total IS NULL THEN 'exact'
            WHEN r.total IS NULL THEN 'relaxed'
            WHEN c.total IS NULL THEN 'reversal'
            WHEN lines > 0 THEN 'reported'
            ELSE 'paired' END AS disposition,
       coalesce(lines, 0) AS times_reported
FROM (SELECT 'network' AS side, row_id, business_date, if(impact = 'None', 'no_impact', 'zero_total') AS if_dropped
      FROM network_feed
      UNION ALL
      SELECT 'ledger', row_id, business_date, if(total <> 0, 'batched', 'zero_total') FROM ledger_feed) f
LEFT JOIN normalized_rows n USING (side, row_id)
LEFT JOIN exact_pass_residual e USING (side, row_id)
LEFT JOIN relaxed_pass_residual r USING (side, row_id)
LEFT JOIN match_cascade c USING (side, row_id)
LEFT JOIN (SELECT side, row_id, count(*) AS lines
           FROM (SELECT unnest(['network', 'ledger']) AS side, unnest([network_row_id, ledger_row_id]) AS row_id
                 FROM union_exceptions)
           GROUP BY ALL) USING (side, row_id)
