-- uses: sum_by_match_key
SELECT * FROM sum_by_match_key WHERE net <> 0
