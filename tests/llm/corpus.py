"""Builders for small test corpora. All texts, pages and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
LABELS = {"doc_id": "bigint", "quality": "int"}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "a.b block cell count digest draw found group ids key kept leaf length lines node probability "
    "rank root row score spans start tokens"
).split()

_SYLLABLES = "ba de fi go ku la me ni or pu ra se ti um va zé".split()


def make_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def make_sentence(seed, num_words=12):
    return " ".join(make_words(seed, num_words)).capitalize() + "."


def make_prose(seed, num_lines=4, words_per_line=25):
    return "\n".join(
        make_sentence(f"{seed}/{line}", words_per_line) for line in range(num_lines)
    )


def make_junk_text(seed):
    """Generate low-quality text. The seed selects all caps, symbols, a menu or repeated words."""
    corruptions = [
        lambda line: "!! ".join(line.upper().split()),
        lambda line: "$$$ ".join(line.split()),
        lambda line: " | ".join(line.split()),
        lambda line: " ".join(word for word in line.split()[:6] for _ in range(5)),
    ]
    return "\n".join(
        map(corruptions[seed % 4], make_prose(seed, 1 + seed % 3).split("\n"))
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create documents from tuples or auto-numbered texts, and add the conflicting columns."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return with_conflicting_columns(table(spark, DOCUMENTS, rows_with_ids))


def make_embeddings(spark, rows):
    records = [
        (n, None if vector is None else list(vector), *rest)
        for n, vector, *rest in rows
    ]
    return with_conflicting_columns(table(spark, EMBEDDINGS, records))


def cosines(vectors):
    matrix = np.asarray(vectors, np.float32).astype(np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def smallest_reachable(adjacency):
    """Return the smallest node reachable from each node of a symmetric boolean adjacency matrix."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(expanded := reachable @ reachable, reachable):
        reachable = expanded
    return reachable.argmax(axis=1).tolist()
