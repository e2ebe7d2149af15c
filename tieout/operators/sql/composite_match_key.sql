-- uses: normalized_rows
SELECT side, row_id,
       relaxed || '-' || local_time || '-' || coalesce(total::VARCHAR, 'nan') AS exact_key,
       relaxed AS relaxed_key,
       CASE WHEN side = 'ledger' THEN relaxed || '-' || local_time END AS reversal_key,
       base AS base_key,
       base || '-' || merchant AS merchant_key
FROM (SELECT *, coalesce(last_four, 'nan') AS card, program || '-' || card || '-' || stan AS relaxed,
             card || '-' || coalesce(base_amount::VARCHAR, 'nan') || '-' || local_time AS base
      FROM normalized_rows)
