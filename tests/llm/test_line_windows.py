"""Tests for sliding-window line deduplication."""

import random

from stopclock.llm.line_windows import drop_repeated_windows, remove_repeated_windows
from tests.building import values
from tests.llm.corpus import documents


def deduplicate_sequentially(texts):
    seen = set()
    for text in texts:
        lines, duplicate_positions = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for pos in range(len(nonblank_indices) - 2):
            window = tuple(
                lines[index].strip() for index in nonblank_indices[pos : pos + 3]
            )
            if window in seen:
                duplicate_positions.update(range(pos, pos + 3))
            seen.add(window)
        removed = {nonblank_indices[pos] for pos in duplicate_positions}
        for pos in duplicate_positions & {pos - 1 for pos in duplicate_positions}:
            removed.update(range(nonblank_indices[pos], nonblank_indices[pos + 1]))
        yield "\n".join(line for n, line in enumerate(lines) if n not in removed), len(
            removed
        )


def test_matches_sequential_reference_on_random_texts(spark):
    rng = random.Random(5)
    lines = ["a", " a\r", "b", "c", "d", "é", "f", "g", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 16))) for _ in range(200)]
    actual = values(
        remove_repeated_windows(documents(spark, texts)).drop("removed_spans")
    )
    assert [row[1:] for row in actual] == list(deduplicate_sequentially(texts))


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny\na\nb\nz\nb\nc\nd",
        "a\nbc\nd",
        "r\n" * 5 + "end",
    ]
    actual = values(remove_repeated_windows(documents(spark, texts)))
    assert actual == [
        (0, texts[0], [], 0),
        (1, "x\ny\na\nb\nz", [(1, 5), (10, 12)], 8),
        (2, texts[2], [], 0),
        (3, "r\nend", [(1, 4)], 4),
    ]


def test_preserves_schema_and_drops_only_documents_emptied_by_deduplication(spark):
    long_text = "\n".join(map(str, range(60_000)))
    partial_duplicate = "\n".join(
        f"new {n}" if n % 4 == 3 else str(n) for n in range(60_000)
    )
    rows = [
        (None, "a\nb\nc"),
        (1, "\na\nb\nc\n"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, partial_duplicate),
    ]
    docs_df = documents(spark, [*rows, (6, "x\ny\nz"), (6, "x\ny\nz")])
    deduped_df = drop_repeated_windows(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id", "text") == [
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "\n".join(f"new {n}" for n in range(3, 60_000, 4))),
        *[(6, "x\ny\nz")] * 2,
        (None, "a\nb\nc"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).isEmpty()
