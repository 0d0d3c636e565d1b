"""Tests for MinHash deduplication against an all-pairs baseline."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stopclock.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.building import values
from tests.llm.corpus import documents, make_prose, smallest_reachable, make_words


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("method", [MinHash(shingle_words=2, block_size=16), MinHash()])
def test_groups_match_brute_force_near_similarity_threshold(spark, method):
    rng = random.Random(2)
    edit_chain = [make_words("chain", 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    cluster = [
        apply_random_edits(make_words("crowd", 100), rng.randrange(1, 9), rng)
        for _ in range(90)
    ]
    texts = [" ".join(words) for words in edit_chain + cluster] + [
        make_prose(n % 20) for n in range(50)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c d e f",
        "a b c d e",
        "a\xa0b",
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, method.shingle_words) for text in texts]
    adjacency = [
        [bool(a) and 100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets]
        for a in shingle_sets
    ]
    roots = smallest_reachable(np.array(adjacency))
    expected = [
        (n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)
    ]
    assert (
        values(find_near_duplicate_groups(documents(spark, texts), method)) == expected
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    words = [f"w{n}" for n in range(1200)]
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:900]), " ".join(words[300:])])
    )
    signature_a, signature_b = map(minhash.signature, shingle_sets)
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.04)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    prefix, suffix, other_suffix = (
        " ".join(make_words(seed, 60_000)) for seed in "abc"
    )
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
        (3, f"{prefix} {suffix} more"),
    ]
    rows += [
        (None, make_prose(1)),
        (5, make_prose(1)),
        (5, make_prose(1)),
        (None, make_prose(2)),
        (7, None),
        (7, None),
    ]
    docs_df = documents(spark, rows)
    assert values(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (1, 1, True),
        (2, 2, True),
        (3, 1, False),
        *[(5, 5, True)] * 2,
        *[(7, 7, True)] * 2,
        (None, 5, False),
        (None, None, True),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id", "key") == [
        (n, "own key") for n in (1, 2, 5, 7, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
