SELECT side, row_id, problem, business_date
FROM (
    SELECT side, row_id, business_date, unnest(own_problems || [
        if(program IS NULL OR stan IS NULL OR clock IS NULL, 'unkeyed', NULL),
        if(NOT regexp_full_match(coalesce(last_four, ''), '[0-9]{4}'), 'bad_last_four', NULL),
        if(NOT regexp_full_match(right(clock, 8), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), 'bad_time', NULL),
        if(NOT regexp_full_match(stan, '[0-9]{6}'), 'bad_stan', NULL)]) AS problem
    FROM (
        SELECT 'network' AS side, row_id, business_date, program, lastfour AS last_four, stan, locdatetime AS clock,
               [if(impact IN ('Debit', 'Credit', 'None'), NULL, 'bad_impact'),
                if(amount IS NULL, 'null_amount', NULL),
                if(bin IN (SELECT bin FROM bank_bins), NULL, 'unknown_bin')] AS own_problems
        FROM network_feed
        UNION ALL
        SELECT 'ledger', row_id, business_date, program, last_four, right(stan, 6), localtransactiondate,
               [if(total IS NULL, 'null_total', NULL),
                if(purchases IS NULL OR refunds IS NULL, 'null_base', NULL),
                if(tranlog_id IS NULL, 'null_tranlog_id', NULL),
                if(bank IN (SELECT bank FROM bank_bins), NULL, 'unknown_bank')]
        FROM ledger_feed
    )
)
WHERE problem IS NOT NULL
