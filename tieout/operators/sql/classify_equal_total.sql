-- uses: pair_by_base_amount
SELECT * FROM pair_by_base_amount WHERE kind = 'equal'
