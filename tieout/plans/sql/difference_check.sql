-- uses: daily_controls
SELECT * EXCLUDE (drawdown_rows, network_only_rows, overpost_rows, fee_rows) FROM daily_controls
