-- uses: report_drawdown
SELECT *, (median(abs(net - median_net)) OVER (PARTITION BY program))::DECIMAL(28,4) AS spread,
       count(*) OVER (PARTITION BY program) >= 7 AND abs(net - median_net) > 5 * spread AS is_unusual
FROM (SELECT business_date, program, net, median(net::DECIMAL(28,4)) OVER (PARTITION BY program) AS median_net
      FROM report_drawdown)
