-- uses: classify_equal_total
SELECT coalesce(n.business_date, l.business_date) AS business_date, n.network_row_id, l.ledger_row_id,
       coalesce(n.merchant, l.merchant) AS merchant, n.network_total, l.ledger_total
FROM (SELECT p.*, f.caname AS merchant
      FROM classify_equal_total p JOIN network_feed f ON f.row_id = p.network_row_id) n
FULL JOIN (SELECT p.*, f.merchant
           FROM classify_equal_total p JOIN ledger_feed f ON f.row_id = p.ledger_row_id
           QUALIFY row_number() OVER (PARTITION BY f.business_date, f.tranlog_id ORDER BY f.row_id DESC) = 1) l
    ON n.business_date = l.business_date AND n.last_four IS NOT DISTINCT FROM l.last_four
    AND n.base_amount = l.base_amount AND n.local_time = l.local_time AND n.merchant IS NOT DISTINCT FROM l.merchant
WHERE n.network_total IS DISTINCT FROM l.ledger_total
