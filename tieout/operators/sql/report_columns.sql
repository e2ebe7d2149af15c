-- uses: report_overposts
SELECT business_date, tranlog_id, bank, reason, ledger_total FROM report_overposts
