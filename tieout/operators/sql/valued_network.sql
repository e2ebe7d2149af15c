-- Every settlement with its signed, unrounded value.
SELECT *,
       (amount + coalesce(fee, 0))::DECIMAL(28,4)
           * CASE impact WHEN 'Debit' THEN 1 WHEN 'Credit' THEN -1 WHEN 'None' THEN 0 END AS value
FROM network_feed
