"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

NEAREST_VECTORS = """
WITH quantised AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH RECURSIVE pages AS (
    SELECT *, lower(trim(coalesce(source, ''))) AS host, string_split(text, chr(10)) AS lines,
        ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160) AS blanks,
        dense_rank() OVER (ORDER BY text) AS page
    FROM documents
), page_lines AS MATERIALIZED (
    SELECT DISTINCT host, page, line
    FROM (SELECT host, page, unnest([trim(x, blanks) FOR x IN lines]) AS line FROM pages)
    WHERE line <> ''
), recurring AS (
    SELECT line FROM page_lines GROUP BY host, line HAVING count(*) >= 4
), worded AS (
    SELECT DISTINCT page, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM pages
    WHERE page IN (SELECT page FROM page_lines SEMI JOIN recurring USING (line))
), placed AS (
    SELECT page, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), members AS MATERIALIZED (
    SELECT DISTINCT page, concat_ws(
        ' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text,
        lead(word, 3) OVER in_text, lead(word, 4) OVER in_text
    ) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY page ORDER BY place)
    QUALIFY place < greatest(n_words - 4, 1)
), sets AS MATERIALIZED (
    SELECT page, list(shingle) AS shingles, count(*) AS size FROM members GROUP BY page
), rarest AS MATERIALIZED (
    -- Texts that are 80 % alike share one of the rarest fifth of their shingles.
    SELECT page, shingle
    FROM members JOIN (SELECT shingle, count(*) AS n FROM members GROUP BY shingle) USING (shingle)
    QUALIFY 5 * (row_number() OVER (PARTITION BY page ORDER BY n, shingle) - 1)
        <= count(*) OVER (PARTITION BY page)
), pairs AS MATERIALIZED (
    SELECT DISTINCT a.page, b.page AS other FROM rarest a JOIN rarest b USING (shingle)
), links AS MATERIALIZED (
    SELECT pairs.* FROM pairs JOIN sets a USING (page) JOIN sets b ON pairs.other = b.page
    WHERE 180 * len(list_intersect(a.shingles, b.shingles)) >= 80 * (a.size + b.size)
), reached AS (
    SELECT page, page AS root FROM links GROUP BY page HAVING page = min(other)
    UNION
    SELECT links.other, reached.root FROM reached JOIN links USING (page)
), originals AS (
    SELECT page, coalesce(min(root), page) AS original
    FROM pages LEFT JOIN reached USING (page)
    GROUP BY page
), totals AS (
    SELECT host, count(DISTINCT original) AS host_pages
    FROM pages JOIN originals USING (page)
    GROUP BY host
), frequent AS (
    SELECT host, line
    FROM page_lines JOIN originals USING (page) JOIN totals USING (host)
    GROUP BY host, line, host_pages
    HAVING count(DISTINCT original) >= 4 AND count(DISTINCT original) / host_pages > 0.01
), cleaned AS (
    SELECT *, [x FOR x IN lines IF list_contains(boilerplate, trim(x, blanks)) IS NOT TRUE] AS kept
    FROM pages LEFT JOIN (SELECT host, list(line) AS boilerplate FROM frequent GROUP BY host)
    USING (host)
), joined AS (
    SELECT * REPLACE (
        CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text
    )
    FROM cleaned
)
SELECT doc_id, text, lang, source, length(text) AS n_chars,
    coalesce(len(lines) - len(kept), 0)::INTEGER AS n_lines_dropped
FROM joined
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), members AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
USING (doc_id)
"""
