WITH RECURSIVE starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start
    FROM document_words WHERE len(words) > 0
), members AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM members a JOIN members b USING (shingle)
    GROUP BY 1, 2
), links AS (
    SELECT a, b, common = x.n AND common = y.n AS is_equal
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_equal), doc_id) AS class_id
FROM sizes
