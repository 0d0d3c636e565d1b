"""Deduplicate passages across a corpus using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stopclock.llm.columns import document_key, aggregate_by_key, hash128
from stopclock.llm.workspace import materialise_result, workspace

# Whitespace trimmed from both ends of a line before comparison.
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_windows(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for each row of ``docs``.

    A window is ``window_size`` consecutive trimmed lines, ignoring blank lines. Its first
    occurrence is the one with the smallest ``doc_id`` and line number. All lines covered by a later
    occurrence are removed, even within the same document. ``removed_spans`` lists the merged line
    ranges (zero-based, inclusive), and ``lines_removed`` counts the lines in them.

    Null texts and texts with too few lines are unchanged; there is no maximum length. Null IDs
    sort first, and ties on ID are broken by text hash. Rows with the same ID and text are treated
    as one document and get the same result. Extra columns are ignored, and empty input returns
    no rows.
    """
    lines_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return _remove_duplicate_spans(docs.select("doc_id", "text"), window_size).select(
        "row.doc_id",
        "text",
        col("spans").alias("removed_spans"),
        lines_removed.cast("long").alias("lines_removed"),
    )


def drop_repeated_windows(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_windows`, preserving all other columns.

    Documents that lose all of their non-blank lines are dropped.
    """
    deduplicated = _remove_duplicate_spans(docs, window_size)
    is_emptied = coalesce(col("emptied"), lit(False))
    rows = deduplicated.filter(~is_emptied).select(
        col("row").withField("text", col("text")).alias("row")
    )
    return rows.select("row.*")


def _remove_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each ``row``, its duplicate ``spans`` and cleaned ``text``, shuffling texts once."""
    with workspace(docs.sparkSession) as store:
        duplicate_spans = materialise_result(
            _find_duplicate_spans(store(_hash_windows(docs, window_size)), window_size)
        )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    joined = rows.join(duplicate_spans.hint("shuffle_hash"), "key", "left")
    has_duplicates = col("spans").isNotNull()
    text = col("row.text")
    return joined.select(
        "row",
        when(has_duplicates, _text_without_spans(text, col("spans")))
        .otherwise(text)
        .alias("text"),
        coalesce("spans", array()).alias("spans"),
        "emptied",
    )


def _hash_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Hash each window. ``place`` is its offset among the document's ``filled`` non-blank lines."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(
            i.alias("number"), btrim(line, lit(_TRIM_CHARS)).alias("text")
        ),
    )
    lines = F.filter(numbered_lines, lambda line: line["text"] != "")
    num_windows = greatest(size("lines") - window_size + 1, lit(0))
    shifted = [
        F.slice("lines", i + 1, num_windows).alias(f"line{i}")
        for i in range(window_size)
    ]
    return (
        docs.select(document_key().alias("key"), lines.alias("lines"))
        .select("key", size("lines").alias("filled"), posexplode(arrays_zip(*shifted)))
        .select(
            hash128(*(f"col.line{i}.text" for i in range(window_size))).alias("hash"),
            "key",
            "filled",
            col("pos").alias("place"),
            col("col.line0.number").alias("first"),
            col(f"col.line{window_size - 1}.number").alias("last"),
        )
        .select("hash.*", "key", "filled", "place", "first", "last")
    )


def _find_duplicate_spans(windows: DataFrame, window_size: int) -> DataFrame:
    """Return merged ``spans`` and an ``emptied`` flag for each document with duplicate windows.

    First occurrences are found with an aggregation and a join, which can both split a skewed key.
    """
    occurrence = struct("key", "place")
    window_stats = aggregate_by_key(
        windows, "high", "low", origin=F.min(occurrence), occurrences=count("*")
    )
    repeated_hashes = window_stats.filter("occurrences > 1")
    duplicates = windows.join(repeated_hashes, ["high", "low"]).filter(
        occurrence != col("origin")
    )
    duplicates_by_doc = duplicates.groupBy("key", "filled").agg(
        sort_array(collect_set(struct("place", "first", "last"))).alias("windows")
    )

    def find_boundaries(offset: int) -> Column:
        """Return windows that neither overlap nor adjoin the previous (-1) or next (1) window."""

        def is_boundary(current: Column, index: Column) -> Column:
            distance = F.abs(get("windows", index + offset)["place"] - current["place"])
            return coalesce(distance > window_size, lit(True))

        return F.filter("windows", is_boundary)

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda start, end: struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )
    lines_spanned = (
        element_at("windows", -1)["place"]
        - element_at("windows", 1)["place"]
        + window_size
    )
    is_emptied = (size("spans") == 1) & (lines_spanned == col("filled"))
    return duplicates_by_doc.withColumn("spans", spans).select(
        "key", "spans", is_emptied.alias("emptied")
    )


def _text_without_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with the lines covered by ``spans`` removed."""
    starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 0)

    def get_retained_lines(lines: Column) -> Column:
        def slice_gap(start: Column, span: Column) -> Column:
            return F.slice(
                lines, start + 1, coalesce(span["first"], size(lines)) - start
            )

        return flatten(zip_with(starts, spans, slice_gap))

    # Passing the lines as an argument splits the text once instead of once per gap.
    return array_join(
        flatten(transform(array(split(text, "\n")), get_retained_lines)), "\n"
    )
