"""DuckDB reference implementations of the queries expressible in SQL, run against views named after the tables."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), totals AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), judged AS (
    SELECT keyed.*, count(DISTINCT doc_id) OVER (PARTITION BY keyed.source, bare) AS holders,
           bare <> '' AND holders >= 3 AND holders / pages > 0.02 AS dropped
    FROM keyed JOIN totals ON keyed.source IS NOT DISTINCT FROM totals.source
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run,
                                      lead(word, 3) OVER run, lead(word, 4) OVER run) AS shingle
    FROM placed WINDOW run AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(member) AS component_id,
       min(member) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), comparable AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
), links AS (
    SELECT one, other FROM comparable WHERE cosine >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON one = member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(member) AS component_id,
       min(member) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
