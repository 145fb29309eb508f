"""Brute-force DuckDB reference queries for the parts of :mod:`demandcycles.llm.queries` expressible in SQL."""

# Connected components: label each ID in ``nodes`` with the smallest reachable ID.
# ``links(one, other)`` must contain every edge in both directions.
COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, links.other FROM reached JOIN links ON one = reached.other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93),
{COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id AS id,
        unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
            lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY ALL),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
{COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id FROM nodes JOIN components USING (id)"""
