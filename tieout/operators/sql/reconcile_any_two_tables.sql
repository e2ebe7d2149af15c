SELECT match_key,
       CASE WHEN bool_and(is_left) THEN 'left_only'
            WHEN bool_and(NOT is_left) THEN 'right_only'
            ELSE 'amount_differs' END AS status,
       count(*) FILTER (is_left) AS left_rows,
       count(*) FILTER (NOT is_left) AS right_rows,
       coalesce(sum(amount) FILTER (is_left), 0)::DECIMAL(18,2) AS left_total,
       coalesce(sum(amount) FILTER (NOT is_left), 0)::DECIMAL(18,2) AS right_total,
       (left_total - right_total)::DECIMAL(18,2) AS net
FROM (SELECT *, CASE WHEN abs(price) < 1e13 THEN round_even(price::VARCHAR::DECIMAL(38,24), 2) END AS amount
      FROM (SELECT true AS is_left, o_orderkey AS match_key, o_totalprice AS price FROM orders
            UNION ALL
            SELECT false, l_orderkey, l_extendedprice FROM lineitem))
GROUP BY match_key
HAVING net <> 0
