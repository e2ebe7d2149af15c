-- uses: classify_fee_mismatch, shown_network, shown_ledger
SELECT p.business_date, p.network_row_id, p.ledger_row_id,
       n.* EXCLUDE (business_date, row_id) RENAME (program AS network_program, stan AS network_stan),
       l.* EXCLUDE (business_date, row_id, base_amount) RENAME (program AS ledger_program, stan AS ledger_stan)
FROM classify_fee_mismatch p
JOIN shown_network n ON n.row_id = p.network_row_id
JOIN shown_ledger l ON l.row_id = p.ledger_row_id
