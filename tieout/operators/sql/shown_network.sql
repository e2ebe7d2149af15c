-- uses: normalize_network
-- Settlements as the reports show them.
SELECT f.* REPLACE (n.program AS program, n.fee AS fee, n.local_time AS locdatetime), n.total AS network_total
FROM network_feed f JOIN normalize_network n ON n.row_id = f.row_id
