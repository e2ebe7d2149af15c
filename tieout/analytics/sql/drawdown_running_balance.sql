-- uses: report_drawdown
SELECT *,
       (business_date - coalesce(max(business_date) FILTER (balance = 0) OVER history,
                                 min(business_date) OVER history - 1))::INTEGER AS days_unbalanced
FROM (
    SELECT program, business_date, coalesce(d.net, 0)::DECIMAL(18,2) AS net,
           (sum(d.net) OVER so_far)::DECIMAL(18,2) AS balance,
           coalesce(sum(d.net) OVER (so_far ROWS 6 PRECEDING), 0)::DECIMAL(18,2) AS net_7d
    FROM (SELECT program,
                 unnest(generate_series(min(business_date), (SELECT max(business_date) FROM report_drawdown),
                                        INTERVAL 1 DAY))::DATE AS business_date
          FROM report_drawdown GROUP BY program)
    LEFT JOIN report_drawdown d USING (program, business_date)
    WINDOW so_far AS (PARTITION BY program ORDER BY business_date)
)
WINDOW history AS (PARTITION BY program ORDER BY business_date)
