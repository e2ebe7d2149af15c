-- uses: normalized_rows, row_disposition
SELECT business_date, side, coalesce(program, '(unknown)') AS program, count(*) AS row_count,
       count(*) FILTER (disposition = 'exact') AS exact_rows,
       count(*) FILTER (disposition = 'relaxed') AS relaxed_rows,
       count(*) FILTER (disposition = 'reversal') AS reversal_rows,
       count(*) FILTER (disposition = 'paired') AS paired_rows,
       count(*) FILTER (disposition = 'reported') AS reported_rows,
       count(*) FILTER (disposition IN ('unkeyed', 'null_total')) AS lost_rows,
       coalesce(sum(abs(total)) FILTER (disposition = 'reported'), 0)::DECIMAL(18,2) AS reported_value,
       (exact_rows + relaxed_rows + reversal_rows + paired_rows) / row_count AS match_rate
FROM normalized_rows JOIN row_disposition USING (side, row_id, business_date)
GROUP BY 1, 2, 3
