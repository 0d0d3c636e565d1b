"""Tests for the Feistel permutation and training shard round trips."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stopclock.llm.hashing import FeistelPermutation
from stopclock.llm.tokens import Vocabulary
from stopclock.llm.training_order import ShardReader, write_training_order
from tests.llm.corpus import documents, make_prose

LAYOUT_OPTIONS = {"sequence_tokens": 64, "shard_sequences": 20, "chain_size": 30}
DOCUMENT_ROWS = [(n, make_prose(n, 2)) for n in range(100)] + [
    (100, make_prose("long", 30, 200)),
    (101, None),
]
DOCUMENT_ROWS += [(102, ""), (None, "no id"), (103, "twice"), (103, "twice")]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("order"))
    index_df = write_training_order(
        documents(spark, DOCUMENT_ROWS), path, vocabulary, "first", **LAYOUT_OPTIONS
    )
    return path, index_df.orderBy("slot").collect()


def read_shard_bytes(path):
    return {
        file.parent.name: file.read_bytes()
        for file in Path(path).glob("shards/*/part-*")
    }


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_inverse_restores_input(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation(indices)) == list(indices)
    assert list(permutation.inverse(permutation(indices))) == list(indices)
    with pytest.raises(ValueError, match="are permuted"):
        permutation(np.array([size]))


def test_permutation_is_uncorrelated_across_keys_and_supports_large_sizes():
    indices = np.arange(20_000)
    order_a, order_b = (FeistelPermutation(len(indices), key)(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(large_permutation.inverse(large_permutation(indices))) == list(indices)


def test_shards_contain_each_token_once_at_its_indexed_position(written, ids_of):
    path, index_rows = written
    expected_ids = {doc_id: ids_of(text) for doc_id, text in DOCUMENT_ROWS}
    position_counts = Counter()
    for (slot, token_ids), row in zip(
        ShardReader(path).read(), index_rows, strict=True
    ):
        assert (slot, len(token_ids)) == (row.slot, row.n_tokens)
        positions = [
            (doc_id, offset)
            for doc_id, start, length in row.spans
            for offset in range(start, start + length)
        ]
        assert token_ids.tolist() == [
            expected_ids[doc_id][offset] for doc_id, offset in positions
        ]
        position_counts.update(positions)
    assert position_counts == Counter(
        (doc_id, offset)
        for doc_id, _ in DOCUMENT_ROWS
        for offset in range(len(expected_ids[doc_id]))
    )


def test_records_are_fixed_width_and_reader_resumes_from_any_slot(written):
    path, index_rows = written
    reader = ShardReader(path)
    shards = read_shard_bytes(path)
    assert sum(map(len, shards.values())) == len(index_rows) * (2 * 64 + 8)
    assert reader.layout.permutation(
        [row.sequence_id for row in index_rows]
    ).tolist() == [*range(len(index_rows))]
    for row in index_rows:
        shard = shards[f"shard={row.shard}"]
        record = np.frombuffer(
            shard, reader.layout.record, count=1, offset=row.byte_offset
        )
        assert record[["crc32", "n_tokens"]].item() == (row.crc32, row.n_tokens)
    all_sequences = [token_ids.tolist() for _, token_ids in reader.read()]
    for start_slot in (19, 20, 47, len(index_rows)):
        assert [
            token_ids.tolist() for _, token_ids in reader.read(start_slot)
        ] == all_sequences[start_slot:]


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, vocabulary, tmp_path):
    def write_shards(dir_name, key, num_partitions):
        docs_df = documents(spark, DOCUMENT_ROWS[:100]).repartition(num_partitions)
        write_training_order(
            docs_df, str(tmp_path / dir_name), vocabulary, key, **LAYOUT_OPTIONS
        )
        return read_shard_bytes(tmp_path / dir_name)

    assert (
        write_shards("a", "first", 1)
        == write_shards("b", "first", 5)
        != write_shards("c", "second", 5)
    )


def test_text_round_trips_with_lossless_tokenizer_and_ids_above_uint16(spark, tmp_path):
    large_vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=70_000)
    text = make_prose("text") + "  é\n"
    write_training_order(
        documents(spark, [text]), str(tmp_path), large_vocabulary, "key"
    )
    ((_, token_ids),) = ShardReader(str(tmp_path)).read()
    assert (
        Tokenizer.from_str(large_vocabulary.definition).decode(token_ids[:-1]),
        token_ids[-1],
    ) == (text, 70_000)


def test_write_to_existing_output_fails_without_modifying_shards(
    spark, vocabulary, written
):
    shards_before = read_shard_bytes(written[0])
    with pytest.raises(AnalysisException, match="already exists"):
        write_training_order(documents(spark, ["more"]), written[0], vocabulary, "key")
    assert read_shard_bytes(written[0]) == shards_before


def test_reader_raises_on_corrupt_record(written, tmp_path):
    copy_dir = shutil.copytree(written[0], tmp_path / "copy")
    (shard_file,) = copy_dir.glob("shards/shard=1/part-*")
    # Simulate corruption by overwriting the first two bytes.
    shard_file.write_bytes(b"\xff\xff" + shard_file.read_bytes()[2:])
    with pytest.raises(ValueError, match="slot 20 in shard 1"):
        list(ShardReader(str(copy_dir)).read())


def test_empty_input_writes_manifest_without_shards(spark, vocabulary, tmp_path):
    assert write_training_order(
        documents(spark, []), str(tmp_path), vocabulary, "key"
    ).isEmpty()
    assert list(ShardReader(str(tmp_path)).read()) == []
