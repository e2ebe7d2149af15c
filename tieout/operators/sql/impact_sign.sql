SELECT row_id, impact, (CASE impact WHEN 'Debit' THEN 1 WHEN 'Credit' THEN -1 WHEN 'None' THEN 0 END)::TINYINT AS sign
FROM network_feed
