-- uses: feed_days, union_exceptions
SELECT business_date, coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_difference
FROM feed_days LEFT JOIN union_exceptions USING (business_date)
GROUP BY business_date
