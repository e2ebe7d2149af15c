-- uses: normalize_network, normalize_ledger
-- Both feeds stacked. share is what a row adds to a net.
SELECT *, program IS NOT NULL AND stan IS NOT NULL AND local_time IS NOT NULL AS keyed
FROM (SELECT 'network' AS side, *, total AS share FROM normalize_network
      UNION ALL BY NAME
      SELECT 'ledger' AS side, *, -total AS share FROM normalize_ledger)
