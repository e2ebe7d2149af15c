-- Each document with the smallest id, and the number, of the documents that have its text up to spacing.
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(collapsed) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS collapsed FROM documents)
WINDOW same_text AS (PARTITION BY collapsed)
