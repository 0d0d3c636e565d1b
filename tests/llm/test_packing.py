"""Tests for tokenization and first-fit decreasing sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopclock.llm import tokens
from stopclock.llm.packing import FirstFitPacker, assemble_sequences, pack
from stopclock.llm.tokens import Encoder, Vocabulary
from tests.building import values
from tests.llm.corpus import documents, make_prose

SPACES = " \t\n\r\x0b\x0c\x1c\x85\xa0\u2003"
FRAGMENTS = [*SPACES, *"\x00\x01'sΣİ7.é\u0301漢😀", "The", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    vocabulary = Vocabulary.load(f"{name}.json", 0)
    rng = random.Random(3)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert encoder.word_by_word == by_word
    for seed in range(300):
        texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3)]
        texts += [make_prose(seed, 1)] * (seed % 2)
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_selects_same_bin_as_linear_scan(sizes):
    packer = FirstFitPacker(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_each_token_is_packed_once_and_sequences_are_contiguous(
    spark, vocabulary, ids_of
):
    texts = [make_prose(n, 1, 1 + n % 60) for n in range(400)] + [
        None,
        "",
        make_prose("long", 40, 500),
    ]
    texts += ["a " * 255, "a " * 256]
    packed_df = pack(documents(spark, texts), vocabulary, capacity=256, group_size=200)

    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    chunks = packed_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert [tokens_by_doc[n] for n in range(len(texts))] == list(map(ids_of, texts))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(tokens_by_sequence[chunk.sequence_id])
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        assert 4 * chunk.length == len(chunk.ids)
        tokens_by_sequence[chunk.sequence_id] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    lengths = list(map(len, tokens_by_sequence.values()))
    assert max(lengths) == 256 and np.mean(lengths) > 0.98 * 256

    repacked_df = pack(
        documents(spark, texts).repartition(3), vocabulary, capacity=256, group_size=200
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, vocabulary, ids_of):
    texts = ["a " * 12, "b " * 7, "c"]
    sequences_df = assemble_sequences(
        pack(documents(spark, texts), vocabulary, capacity=16), 16, pad_id=9
    )
    actual = [
        (offsets, np.frombuffer(ids, "<u4").tolist())
        for *_, offsets, ids in values(sequences_df)
    ]
    assert actual == [
        ([0, 13], [*ids_of(texts[0]), *ids_of("c"), 9]),
        ([0], ids_of(texts[1])),
    ]


def test_duplicate_rows_with_null_ids_are_all_packed_and_balanced_across_groups(
    spark, vocabulary
):
    packed_df = pack(
        documents(spark, [(None, "same")] * 600).coalesce(1), vocabulary, group_size=100
    )
    group_sizes = Counter(
        sequence_id >> 32 for sequence_id in values(packed_df, "sequence_id")
    )
    assert group_sizes.total() == 600 and max(group_sizes.values()) < 150
    assert pack(documents(spark, []), vocabulary).isEmpty()
