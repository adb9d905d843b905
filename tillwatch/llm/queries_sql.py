"""Brute-force DuckDB SQL for the corpus queries that have a deterministic result."""


def _connected_components_sql(table: str, id_column: str, component_column: str) -> str:
    """Build the final CTE and ``SELECT`` of a recursive connected components query.

    The preceding ``WITH`` clause must define ``links(id, other)`` with edges in both directions.
    """
    return f"""
reachable(id, other) AS (
    SELECT {id_column}, {id_column} FROM {table}
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id AS {id_column}, (SELECT count(*) FROM links WHERE links.id = reachable.id) AS n_links,
       min(other) AS {component_column}, min(other) = id AS kept
FROM reachable
GROUP BY id
"""


_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), {_WORD_PATTERN}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (
        SELECT doc_id, len(words) AS length, unnest(words) AS word,
               unnest(range(greatest(len(words), 1))) AS place
        FROM texts
    )
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= length
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle IS NOT DISTINCT FROM b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),{_connected_components_sql("documents", "doc_id", "class_id")}"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x, 0)::DOUBLE) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95
),{_connected_components_sql("embeddings", "vec_id", "component_id")}"""

BOILERPLATE_REMOVAL = """
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT source, trimmed
    FROM lines JOIN sites USING (source)
    WHERE trimmed <> ''
    GROUP BY source, trimmed, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 50 * count(DISTINCT doc_id) > pages
),
cleaned AS (
    SELECT doc_id, count(b.source) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.source IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate b USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars,
       coalesce(dropped, 0)::INT AS lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
