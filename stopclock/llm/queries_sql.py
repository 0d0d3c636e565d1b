"""Brute-force DuckDB SQL reference implementations of some of :mod:`stopclock.llm.queries`."""

# Expects ``nodes(id)`` and ``links(id, other)`` with each edge in both directions.
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest(if(len(words) < 2, words, list_transform(
        list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingle
    FROM split
), nodes AS (
    SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
), links AS (
    SELECT overlap.id, other
    FROM (SELECT a.id, b.id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) overlap
    JOIN nodes a ON a.id = overlap.id JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), {_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS wording,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE wording <> ''
), later AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, place, list(wording) OVER (
              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
          FROM filled)
    WHERE len(three) = 3
    QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1
), spans AS (
    SELECT doc_id, min(number)::INTEGER AS low, max(number)::INTEGER AS high
    FROM (SELECT doc_id, number,
                 place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
          FROM filled f SEMI JOIN later l
          ON f.doc_id = l.doc_id AND f.place BETWEEN l.place AND l.place + 2)
    GROUP BY doc_id, run
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN spans ON lines.doc_id = spans.doc_id AND number BETWEEN low AND high
    GROUP BY doc_id
), removed AS (
    SELECT doc_id, list({'first': low, 'last': high} ORDER BY low) AS ranges,
           sum(high - low + 1) AS total
    FROM spans GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(ranges, []) AS removed_spans, coalesce(total, 0)::BIGINT AS lines_removed
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)
"""
