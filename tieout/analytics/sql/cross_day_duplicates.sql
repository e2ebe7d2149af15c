SELECT 'network' AS side, row_id, business_date, first_value(row_id) OVER item AS first_row_id,
       first_value(business_date) OVER item AS first_date, amount
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_id, business_date))) AS source FROM network_feed)
WINDOW item AS (PARTITION BY source ORDER BY business_date, row_id)
QUALIFY business_date > first_date
UNION ALL
SELECT 'ledger', row_id, business_date, first_value(row_id) OVER posting,
       first_value(business_date) OVER posting AS first_date, total
FROM ledger_feed
WHERE tranlog_id IS NOT NULL
WINDOW posting AS (PARTITION BY tranlog_id ORDER BY business_date, row_id)
QUALIFY business_date > first_date
