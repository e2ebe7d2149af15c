-- uses: feed_days, report_lines
SELECT business_date,
       count(*) FILTER (report = 'drawdown') AS drawdown_rows,
       count(*) FILTER (report = 'network_only') AS network_only_rows,
       count(*) FILTER (report = 'overposts') AS overpost_rows,
       count(*) FILTER (report = 'fees') AS fee_rows,
       coalesce(sum(amount) FILTER (report = 'drawdown'), 0)::DECIMAL(18,2) AS drawdown_net,
       coalesce(sum(amount) FILTER (report = 'network_only'), 0)::DECIMAL(18,2) AS network_only_total,
       coalesce(sum(amount) FILTER (report = 'overposts'), 0)::DECIMAL(18,2) AS overpost_total,
       coalesce(sum(amount) FILTER (report = 'fees'), 0)::DECIMAL(18,2) AS fee_total,
       (network_only_total + overpost_total + fee_total)::DECIMAL(18,2) AS total_difference,
       (drawdown_net - total_difference)::DECIMAL(18,2) AS difference_check
FROM feed_days LEFT JOIN report_lines USING (business_date)
GROUP BY business_date
