-- uses: matchable_rows
SELECT left_out,
       count(*) FILTER (n = 1 AND l = 1) AS unique_matches,
       coalesce(sum(n + l) FILTER (n > 0 AND l > 0 AND n + l > 2), 0)::BIGINT AS ambiguous_rows,
       coalesce(sum(n + l) FILTER (n = 0 OR l = 0), 0)::BIGINT AS lone_rows,
       coalesce(sum(n * l), 0)::BIGINT AS pair_count,
       coalesce(max(n * l), 0) AS largest_pairing
FROM (VALUES ('none', 0), ('program', 16), ('last_four', 8), ('stan', 4), ('local_time', 2), ('total', 1))
    variants(left_out, mask)
LEFT JOIN (SELECT grouping(program, last_four, stan, local_time, total) AS mask,
                  count(*) FILTER (side = 'network') AS n, count(*) FILTER (side = 'ledger') AS l
           FROM matchable_rows
           GROUP BY business_date, GROUPING SETS (
               (program, last_four, stan, local_time, total), (last_four, stan, local_time, total),
               (program, stan, local_time, total), (program, last_four, local_time, total),
               (program, last_four, stan, total), (program, last_four, stan, local_time))) USING (mask)
GROUP BY left_out
