WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place + 1:place + 5], ' ')
                                  FOR place IN range(greatest(len(words) - 4, 1))]) AS shingles
    FROM texts
    WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner
    FROM members AS own
    JOIN members AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT partner, reached FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(max(len(shingles)), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach
LEFT JOIN sets USING (doc_id)
GROUP BY doc_id
