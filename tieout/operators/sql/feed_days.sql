-- The business dates in either feed.
SELECT business_date FROM network_feed
UNION
SELECT business_date FROM ledger_feed
