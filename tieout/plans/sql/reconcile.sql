-- uses: daily_controls
SELECT business_date,
       unnest(['drawdown', 'network_only', 'overposts', 'fees']) AS report,
       unnest([drawdown_rows, network_only_rows, overpost_rows, fee_rows]) AS row_count,
       unnest([drawdown_net, network_only_total, overpost_total, fee_total]) AS total,
       difference_check
FROM daily_controls
