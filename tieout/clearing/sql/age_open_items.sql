-- uses: open_items, match_late_postings, feed_days
SELECT side, program,
       CASE WHEN age >= 15 THEN '15+' WHEN age >= 8 THEN '8-14' WHEN age >= 2 THEN '2-7' ELSE '0-1' END AS age_band,
       count(*) AS item_count, sum(total)::DECIMAL(18,2) AS total, sum(abs(total))::DECIMAL(18,2) AS gross,
       min(business_date) AS oldest_date
FROM (SELECT *, (SELECT max(business_date) FROM feed_days) - business_date AS age FROM open_items)
ANTI JOIN (SELECT unnest(['network', 'ledger']) AS side, unnest([network_row_id, ledger_row_id]) AS row_id
           FROM match_late_postings) USING (side, row_id)
GROUP BY ALL
