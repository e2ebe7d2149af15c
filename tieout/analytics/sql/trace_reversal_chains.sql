-- Walks outward from the chains' ends. Whatever is never reached is on or behind a loop.
WITH RECURSIVE postings AS (
    SELECT tranlog_id, row_id, reversalid, total
    FROM ledger_feed
    WHERE tranlog_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tranlog_id)
), reached(tranlog_id, total, status, root_id, depth) AS (
    SELECT tranlog_id, total, if(reversalid IS NULL, 'rooted', 'orphan'),
           if(reversalid IS NULL, tranlog_id, NULL), if(reversalid IS NULL, 0, NULL)
    FROM postings
    WHERE reversalid IS NULL OR reversalid NOT IN (SELECT tranlog_id FROM postings)
    UNION ALL
    SELECT p.tranlog_id, p.total, r.status, r.root_id, r.depth + 1
    FROM postings p JOIN reached r ON p.reversalid = r.tranlog_id
)
SELECT tranlog_id, row_id, coalesce(status, 'loop') AS status, root_id, depth, chain_total
FROM postings
LEFT JOIN reached USING (tranlog_id)
LEFT JOIN (SELECT root_id, coalesce(sum(total), 0)::DECIMAL(28,4) AS chain_total FROM reached GROUP BY root_id)
    USING (root_id)
WHERE reversalid IS NOT NULL
