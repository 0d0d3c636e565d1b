"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from stopclock.llm.batches import (
    Columns,
    binary_column,
    map_texts,
    lengths_to_offsets,
    positions_within_segments,
    slice_by_bytes,
    split_words,
)
from stopclock.llm.columns import sanitize_utf8

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256
# Control character that terminates each word when several words are encoded as one text.
_MARK = "\x01"
# Sample text for checking that a tokenizer ignores whitespace and encodes words independently.
_PROBE = " It's 12  words,\tor\n\nso:\r\nÉn ő!\x0b(of the\x0cway) \x01 end "


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer, the EOS token id that ends each document, and the token id dtype."""

    definition: str = field(repr=False)
    end_id: int
    dtype: str

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Read ``name`` from ``folder`` or ``$TOKENIZER_DIR``. Executors do not need the file."""
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        definition = Path(folder, name).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")


class Encoder:
    """A tokenizer wrapper that returns identical ids but caches them per word where possible."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.dtype(vocabulary.dtype)
        self._mark = self._ids(_MARK)
        per_word_ids = list(chain.from_iterable(map(self._ids, _PROBE.split())))
        self.word_by_word = len(self._mark) == 1 and self._ids(_PROBE) == per_word_ids
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._dtype)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self.word_by_word:
            return self._one_by_one(texts.to_pylist())
        words, offsets = split_words(texts)
        ids = self._of_words(words.dictionary.cast(pa.string())).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), self._dtype) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(tokens) for tokens in ids])
        )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. A full cache evicts its newest entries."""
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            oldest_half = slice(len(self._words) // 2)
            self._words, self._word_ids = (
                self._words[oldest_half],
                self._word_ids[oldest_half],
            )
        # This argument order builds the hash table from the batch's words, not the whole cache.
        batch_indices = np.array(pc.index_in(self._words, words).fill_null(-1))
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._learn(misses[chunk])
            for chunk in slice_by_bytes(misses, 1 << 18)
            if len(misses)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        delimiter = f" {_MARK} "
        starts = range(0, len(word_list), _WORDS_PER_CALL)
        delimited_ids, _ = self._one_by_one(
            [
                delimiter.join(word_list[start : start + _WORDS_PER_CALL]) + delimiter
                for start in starts
            ]
        )
        ends = np.flatnonzero(delimited_ids == self._mark[0])
        if len(ends) == len(word_list):
            ids = np.delete(delimited_ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = self._one_by_one(word_list)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    piece_tokens: int,
    num_groups: int,
    seed: int,
) -> DataFrame:
    """Tokenize documents, append EOS, split every ``piece_tokens`` and group the pieces at random.

    The columns are ``group``, ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the
    raw bytes of an array of the vocabulary's dtype. Null text is treated as empty. Groups are
    assigned by hashing the document id and text, and duplicate rows are salted to avoid skew.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_worker_encoder(broadcast_vocab.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], broadcast_vocab.value.end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // piece_tokens)
        doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
        starts = positions_within_segments(piece_counts) * piece_tokens
        lengths = np.minimum(sizes[doc_indices] - starts, piece_tokens)
        row_hashes = batch["draw"].to_pandas()
        return {
            "draw": (row_hashes + row_hashes.groupby(row_hashes).cumcount()).to_numpy()[
                doc_indices
            ],
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[doc_indices],
            "ids": binary_column(ids, lengths_to_offsets(lengths)),
        }

    row_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    texts = docs.select(row_hash, col("doc_id").cast("long"), sanitize_utf8("text"))
    schema = (
        "draw long, doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    pieces = map_texts(texts, "text", tokenize_batch, schema)
    group = pmod(xxhash64("draw", "start"), lit(num_groups))
    return pieces.select(group.alias("group"), *pieces.columns[1:])
