-- uses: normalize_ledger, format_settlement_date
-- Postings as the reports show them.
SELECT * RENAME (total AS ledger_total)
FROM (SELECT f.* REPLACE (d.rendered AS settlementdate, 0::BIGINT AS batchnumber, l.stan AS stan,
                          l.local_time AS localtransactiondate, -l.total AS total),
             l.base_amount
      FROM ledger_feed f
      JOIN normalize_ledger l ON l.row_id = f.row_id
      JOIN format_settlement_date d ON d.row_id = f.row_id)
