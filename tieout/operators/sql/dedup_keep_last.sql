SELECT row_id, business_date, tranlog_id, total, count(*) OVER versions AS copies,
       (sum(coalesce(total, 0)) OVER versions - coalesce(total, 0))::DECIMAL(28,4) AS dropped_total
FROM ledger_feed
WINDOW versions AS (PARTITION BY business_date, tranlog_id)
QUALIFY row_id = max(row_id) OVER versions
