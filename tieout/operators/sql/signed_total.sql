-- uses: valued_network
SELECT row_id, impact, amount, coalesce(fee, 0)::DECIMAL(18,4) AS fee, value::DECIMAL(28,4) AS signed_total
FROM valued_network
