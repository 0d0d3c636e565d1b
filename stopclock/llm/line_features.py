"""Per-line features for the quality model. No feature depends on a language's vocabulary."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopclock.llm.batches import split_words

# UTF-8 byte classes. A non-ASCII character is counted once, by its leading byte.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_`~",
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)
# Bytes not listed above (control characters) map to class 0.
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_CLASSES = len(_BYTE_CLASSES) + 1

NUM_FEATURES = 2 * (_NUM_CLASSES - 1 + 4) + 6


@dataclass(frozen=True)
class LineFeatures:
    """The document index, character count and feature vector of each non-blank line."""

    owners: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        lines_by_doc = pc.split_pattern(texts.cast(pa.string()), "\n")
        lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
        non_blank = pc.not_equal(lines, "")
        lines = lines.filter(non_blank)
        doc_indices = np.array(pc.list_parent_indices(lines_by_doc).filter(non_blank))
        if not len(lines):
            return cls(
                doc_indices, np.zeros(0), np.zeros((0, NUM_FEATURES), np.float32)
            )

        char_counts = _character_counts(lines)
        line_lengths = char_counts.sum(axis=1)
        word_counts, word_ratios = _word_statistics(lines)
        ratios = np.column_stack([char_counts / line_lengths[:, None], *word_ratios])
        line_codes = lines.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(lines))
        is_duplicate[
            np.unique(doc_indices * len(lines) + line_codes, return_index=True)[1]
        ] = 0
        features = [
            ratios,
            np.sqrt(ratios),
            np.log1p(line_lengths) / 8,
            np.log1p(word_counts) / 8,
            pc.match_substring_regex(lines, r"^\p{Lu}"),
            pc.match_substring_regex(lines, r"[.!?][\"')]?$"),
            is_duplicate,
            np.ones(len(lines)),
        ]
        return cls(
            doc_indices, line_lengths, np.column_stack(features).astype(np.float32)
        )


def _character_counts(lines: pa.StringArray) -> np.ndarray:
    """Count the characters in each line by class."""
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32)[lines.offset :][: len(lines) + 1]
    byte_values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    bins = np.repeat(np.arange(len(lines)) * _NUM_CLASSES, np.diff(offsets))
    bins += _BYTE_TO_CLASS[byte_values]
    return np.bincount(bins, minlength=len(lines) * _NUM_CLASSES).reshape(
        -1, _NUM_CLASSES
    )[:, :-1]


def _word_statistics(lines: pa.StringArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return per-line word counts and short, long, consecutive-repeat and repeated word ratios."""
    words, offsets = split_words(lines)
    counts = np.diff(offsets)
    word_ids = words.indices.to_numpy()
    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    line_word_keys = (
        np.repeat(np.arange(len(lines)) * len(words.dictionary), counts) + word_ids
    )
    is_consecutive_repeat = np.diff(line_word_keys, prepend=-1) == 0
    is_repeat = np.diff(np.sort(line_word_keys), prepend=-1) == 0
    masks = (lengths <= 3, lengths >= 15, is_consecutive_repeat, is_repeat)
    return counts, [
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64) / counts for mask in masks
    ]
