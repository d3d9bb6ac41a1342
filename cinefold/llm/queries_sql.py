"""DuckDB reference queries for the exact dedup jobs, comparing all windows or pairs by brute force.

The queries assume that ids are unique and non-null.
"""

LINE_DEDUP_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), filled AS (
    SELECT doc_id, place, regexp_replace(
        line, '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'
    ) AS trimmed
    FROM lines WHERE trimmed <> ''
), windows AS (
    SELECT doc_id, place, list(place) OVER ahead AS places, list(trimmed) OVER ahead AS next_lines
    FROM filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, place, places[n] AS last_place, next_lines[1:n] AS run
    FROM windows, range(1, 4) AS lengths(n) WHERE n <= len(places)
), repeats AS (
    FROM runs
    WHERE len(run) = 3
       OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place FROM repeats
), losses AS (
    SELECT doc_id, count(*) AS lost FROM removed GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(lost, 0) AS n_removed_lines,
       CASE WHEN lost IS NULL THEN text ELSE coalesce(rest, '') END AS text
FROM documents LEFT JOIN losses USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

SUBSTRING_DEDUP_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split
), passages AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(parts) AS n_words, len(parts) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
