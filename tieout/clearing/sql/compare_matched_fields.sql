-- uses: match_one_to_one, normalize_network, normalize_ledger, format_settlement_date
SELECT *
FROM (
    SELECT m.network_row_id, unnest(['bank', 'merchant', 'base_amount', 'settlement_date']) AS field,
           m.ledger_row_id, m.business_date,
           unnest([b.bank, n.merchant, n.base_amount::VARCHAR, m.business_date::VARCHAR]) AS network_value,
           unnest([l.bank, l.merchant, l.base_amount::VARCHAR, d.settlement_date::VARCHAR]) AS ledger_value
    FROM match_one_to_one m
    JOIN normalize_network n ON n.row_id = m.network_row_id
    JOIN normalize_ledger l ON l.row_id = m.ledger_row_id
    JOIN format_settlement_date d ON d.row_id = m.ledger_row_id
    LEFT JOIN (SELECT DISTINCT bin, bank FROM bank_bins) b ON b.bin = n.bin
)
WHERE network_value IS DISTINCT FROM ledger_value
