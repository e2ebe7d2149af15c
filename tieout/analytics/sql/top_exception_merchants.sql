-- uses: union_exceptions
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY sum(abs(amount)) DESC, merchant))::INTEGER AS place,
       merchant, count(*) AS exception_rows, count(DISTINCT business_date) AS day_count,
       sum(abs(amount))::DECIMAL(18,2) AS gross
FROM union_exceptions
WHERE merchant IS NOT NULL
GROUP BY report, merchant
QUALIFY place <= 10
