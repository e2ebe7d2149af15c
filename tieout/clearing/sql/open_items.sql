-- uses: match_cascade, pair_by_base_amount
-- The rows that end their day without a partner, with their clock in seconds if it is valid.
SELECT *,
       CASE WHEN regexp_full_match(local_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch(try_cast(local_time AS TIME))::INTEGER END AS seconds
FROM match_cascade
SEMI JOIN (SELECT replace(kind, '_only', '') AS side, coalesce(network_row_id, ledger_row_id) AS row_id
           FROM pair_by_base_amount) USING (side, row_id)
