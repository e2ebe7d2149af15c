-- uses: open_items
WITH candidates AS (
    SELECT l.row_id AS ledger_row_id, business_date, l.total, n.row_id AS id, n.total AS part
    FROM open_items l JOIN open_items n USING (business_date, program, last_four, merchant)
    WHERE l.side = 'ledger' AND n.side = 'network' AND abs(n.seconds - l.seconds) <= 600
), every_bundle AS (
    SELECT ledger_row_id, business_date, total, [a.id, b.id] AS ids
    FROM candidates a JOIN candidates b USING (ledger_row_id, business_date, total)
    WHERE a.id < b.id AND a.part + b.part = total
    UNION ALL
    SELECT ledger_row_id, business_date, total, [a.id, b.id, c.id]
    FROM candidates a
    JOIN candidates b USING (ledger_row_id, business_date, total)
    JOIN candidates c USING (ledger_row_id, business_date, total)
    WHERE a.id < b.id AND b.id < c.id AND a.part + b.part + c.part = total
)
SELECT ledger_row_id, business_date, total, count(*) OVER (PARTITION BY ledger_row_id) AS bundles,
       ids[1] AS first_row_id, ids[2] AS second_row_id, ids[3] AS third_row_id
FROM every_bundle
QUALIFY row_number() OVER (PARTITION BY ledger_row_id ORDER BY len(ids), ids) = 1
