-- uses: valued_network
SELECT row_id, business_date, bin, replace(program, 'Beta V2', 'Beta2') AS program, lastfour AS last_four,
       stan, right(locdatetime, 8) AS local_time, caname AS merchant, amount AS base_amount,
       coalesce(fee, 0)::DECIMAL(18,4) AS fee, round_even(value, 2)::DECIMAL(18,2) AS total
FROM valued_network
WHERE impact IS DISTINCT FROM 'None' AND value IS DISTINCT FROM 0
