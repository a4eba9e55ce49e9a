SELECT doc_id, min(doc_id) OVER same_text AS original, count(*) OVER same_text AS files, sha256(body) AS sha256
FROM match_files
WHERE body <> ''
WINDOW same_text AS (PARTITION BY body)
QUALIFY doc_id <> original
