-- uses: normalize_ledger, row_disposition
SELECT p.row_id, p.business_date, total, running_total::DECIMAL(18,2) AS running_total,
       count(*)::INTEGER AS hits, disposition
FROM (SELECT *, sum(abs(total)) OVER (ORDER BY business_date, row_id) AS running_total FROM normalize_ledger) p
JOIN (SELECT (2 * unnest(range(1, 201)) - 1) * sum(abs(total)) AS point_times_400 FROM normalize_ledger)
    ON 400 * running_total >= point_times_400 AND 400 * (running_total - abs(total)) < point_times_400
JOIN row_disposition d ON d.side = 'ledger' AND d.row_id = p.row_id
GROUP BY ALL
