"""Reference implementations of some corpus jobs, written in plain DuckDB SQL over views of the input tables.

These queries enumerate all pairs or permutations, so they are only suitable for small tables.
The tests compare each job's output with its reference query.
"""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"


def _connected_components_sql(nodes_table: str) -> str:
    """Return SQL that maps each node ``id`` to the smallest id reachable through the symmetric edge table ``links``."""
    return f"""
    WITH RECURSIVE reach(id, other) AS (
        SELECT id, id FROM {nodes_table} UNION SELECT id, b FROM reach JOIN links ON other = a)
    SELECT id, min(other) AS component_id FROM reach GROUP BY id"""


def conversation_digests_sql(turns_table: str) -> str:
    return rf"""
    WITH turns AS (
        SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
            row_number() OVER (PARTITION BY conv_id ORDER BY turn, t.role NULLS FIRST, md5(t.text) NULLS FIRST) AS n
        FROM {turns_table} t WHERE conv_id IS NOT NULL),
    joined AS (
        SELECT conv_id, count(*) AS n_turns, string_agg(role || chr(10) || text || chr(10), '' ORDER BY n) AS said,
            coalesce(string_agg(text, '' ORDER BY n) FILTER (role = 'assistant'), '') AS trained
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
        sha256(trained) AS loss_sha256, length(said) + 21 * n_turns + len(regexp_extract_all(said,
            '\\|</?s>|\[/?INST\]|<\|(turn|text|end|im_start|im_end|endoftext)\|>')) AS formatted_chars
    FROM joined"""


CONVERSATION_DIGESTS = conversation_digests_sql("conversations")

EMBEDDING_NEAR_DUPLICATES = f"""
WITH vectors AS MATERIALIZED (SELECT vec_id AS id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.93)
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM ({_connected_components_sql("vectors")})"""

TEXT_NEAR_DUPLICATES = f"""
WITH texts AS (
    SELECT doc_id AS id,
        regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD}) AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, unnest(list_zip(w, w[2:], w[3:], w[4:])[:greatest(len(w) - 3, 1)]) AS shingle FROM texts),
sizes AS MATERIALIZED (SELECT id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n))
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM ({_connected_components_sql("sizes")}) JOIN sizes USING (id)"""

FILTER_INTERACTIONS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w
    FROM documents),
judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        IF(len(w) < 200, 'A', ''),
        IF(100 * list_unique(w) < 50 * len(w), 'B', ''),
        IF(100 * len(regexp_extract_all(t, '[A-Z]')) > 2 * length(t), 'C', ''),
        IF(regexp_matches(t, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
tried AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM judged, unnest({list(map("".join, permutations("ABCDE")))}) o(filter_order), range(1, 6) s(step)),
counted AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, letter,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM tried GROUP BY ALL)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted"""
