-- uses: net_relaxed_key
SELECT * EXCLUDE (outcome) FROM net_relaxed_key WHERE outcome = 'open'
