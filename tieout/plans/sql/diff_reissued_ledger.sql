-- uses: latest_issues
WITH last_versions AS (
    SELECT * EXCLUDE (row_id)
    FROM (SELECT 'old' AS edition, * FROM ledger_feed SEMI JOIN latest_issues USING (business_date)
          UNION ALL BY NAME
          SELECT 'new' AS edition, * EXCLUDE (issue_no) FROM latest_issues)
    WHERE tranlog_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY edition, business_date, tranlog_id)
), changed_fields AS (
    SELECT business_date, tranlog_id, field
    FROM (SELECT business_date, tranlog_id, COLUMNS(* EXCLUDE (edition, business_date, tranlog_id))::VARCHAR
          FROM last_versions)
    UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (business_date, tranlog_id))))
    GROUP BY ALL
    HAVING count(DISTINCT [content]) > 1
)
SELECT business_date, tranlog_id,
       CASE WHEN o.edition IS NULL THEN 'added' WHEN n.edition IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       changed_columns,
       (coalesce(n.total, 0)::DECIMAL(28,4) - coalesce(o.total, 0))::DECIMAL(28,4) AS total_change
FROM (SELECT * FROM last_versions WHERE edition = 'old') o
FULL JOIN (SELECT * FROM last_versions WHERE edition = 'new') n USING (business_date, tranlog_id)
LEFT JOIN (SELECT business_date, tranlog_id, string_agg(field, ',' ORDER BY field) AS changed_columns
           FROM changed_fields GROUP BY ALL) USING (business_date, tranlog_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL
