"""Text queries that can be expressed entirely in DuckDB SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS total
    FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                                      lead(word, 3) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY n) QUALIFY n <= greatest(total - 3, 1)
), incidence AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM incidence AS a JOIN incidence AS b USING (shingle)
    GROUP BY a.doc_id, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    FROM links
    UNION SELECT r.doc_id, links.other FROM reached AS r JOIN links ON r.other = links.doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(min(other), doc_id) AS component_id
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM incidence) USING (doc_id)
LEFT JOIN reached USING (doc_id) GROUP BY doc_id, size
"""
