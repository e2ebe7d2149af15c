SELECT * FROM ledger_reissues QUALIFY issue_no = max(issue_no) OVER (PARTITION BY business_date)
