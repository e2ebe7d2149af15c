SELECT row_id, program, CASE program WHEN 'Gamma Demo' THEN 'GammaDemo' ELSE program END AS drawdown_program
FROM network_feed
