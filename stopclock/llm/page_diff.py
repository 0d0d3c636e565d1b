"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages with similar paths on one host share a template. The lines of two such pages are aligned by
their longest common subsequence (LCS), and the shared lines are removed. Diffing cannot detect
boilerplate that varies between pages, such as rotating adverts and comments. That is removed if its
markup identifies it, or if it lies outside the element that contains the headline and most of the
remaining text.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    floor,
    length,
    sequence,
    size,
    when,
    zeroifnull,
    zip_with,
)

from stopclock.llm.batches import Columns, rows_to_columns, map_groups, map_texts
from stopclock.llm.columns import sanitize_utf8
from stopclock.llm.markup import Page, Zone
from stopclock.llm.workspace import materialise_result
from stopclock.operators.ranking import with_row_index

# Per-line metadata that is shuffled to pair and align pages.
_LINE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("size", "<u4"),
        ("zone", "u1"),
        ("headline", "?"),
        ("depth", "<u4"),
    ]
)
# A neighbour with this fraction of a page's text is a duplicate, not just a template match.
_DUPLICATE_OVERLAP_THRESHOLD = 0.8


class _Outline(NamedTuple):
    digest: bytes
    host: str | None
    path: str
    title: int
    lines: bytes

    @property
    def table(self) -> np.ndarray:
        return np.frombuffer(self.lines, _LINE_DTYPE)


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the items of ``left`` in one LCS with ``right``, using linear memory."""
    mask = np.zeros(len(left), bool)
    if common := set(left.tolist()).intersection(right.tolist()):
        indices = np.flatnonzero([item in common for item in left.tolist()])
        candidates = right[[item in common for item in right.tolist()]]
        mask[indices] = _hirschberg_align(left[indices], candidates)
    return mask


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run Hirschberg's algorithm: halve ``left`` and split ``right`` to maximise the LCS length."""
    if len(left) <= 1 or not len(right):
        return (left[:, None] == right).any(axis=1)
    if np.array_equal(left, right):
        return np.ones(len(left), bool)
    head, tail = np.array_split(left, 2)
    split = (
        _lcs_lengths(head, right) + _lcs_lengths(tail[::-1], right[::-1])[::-1]
    ).argmax()
    return np.append(
        _hirschberg_align(head, right[:split]), _hirschberg_align(tail, right[split:])
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.where(right == item, row[:-1] + 1, row[1:]))
    return row


@dataclass(frozen=True)
class PageDiffer:
    """Diffs each page against the ``reach`` pages before and after it on its host, in path order.

    Duplicates of the page are skipped. The neighbour with the longest common path prefix determines
    which lines are removed. Inside an ``<article>``, a line is removed only if all neighbours
    contain it and there are at least ``reach`` of them, since some may merely quote it. If
    ``use_markup`` is false, only the diff is used.
    """

    reach: int = 4
    use_markup: bool = True
    block_size: int = 1024

    def read(self, url: str, html: str) -> tuple[_Outline, list[str | None]]:
        """Parse a page into its outline and lines, with ``None`` for lines excluded by markup."""
        page = Page(html)
        main_zone = max((line.zone for line in page.lines), default=Zone.PLAIN)
        line_records, line_texts = [], []
        for text, zone, heading, depth in page.lines:
            if not self.use_markup:
                zone, heading = Zone.PLAIN, 0
            elif zone != main_zone:
                zone = Zone.FURNITURE
            # Seed the hash with the zone so menu text does not match the same text in an article.
            line_hash = xxhash.xxh3_64_intdigest(text.encode(), zone)
            is_headline = heading == 1 or (heading > 1 and text in page.title)
            line_records.append((line_hash, len(text), zone, is_headline, depth))
            line_texts.append(None if zone == Zone.FURNITURE else text)
        (host, path), lines = (
            _split_url(url),
            np.array(line_records, _LINE_DTYPE).tobytes(),
        )
        digest = xxhash.xxh3_128_digest(f"{host}\n{page.title}\n".encode() + lines)
        title_hash = xxhash.xxh32_intdigest(page.title.encode())
        return _Outline(digest, host, path, title_hash, lines), line_texts

    def _read_all(
        self, batch: pa.RecordBatch
    ) -> list[tuple[_Outline, list[str | None]]]:
        return list(
            map(self.read, batch["address"].to_pylist(), batch["html"].to_pylist())
        )

    def outlines(self, batch: pa.RecordBatch) -> Columns:
        return rows_to_columns(
            _Outline._fields, [outline for outline, _ in self._read_all(batch)]
        )

    def lines(self, batch: pa.RecordBatch) -> Columns:
        pages = [(outline.digest, lines) for outline, lines in self._read_all(batch)]
        passthrough_columns = {name: batch[name] for name in ("page_id", "url")}
        return {**passthrough_columns, **rows_to_columns(("digest", "lines"), pages)}

    def compare(self, block: pa.RecordBatch) -> Columns:
        """Find the lines to remove from each page of a block, which also holds their neighbours."""
        block = block.sort_by("row_index")
        pages = [_Outline(**row) for row in block.select(_Outline._fields).to_pylist()]
        in_block = (
            block["row_index"].to_numpy() // self.block_size
            == block["block"].to_numpy()
        )
        deletions = []
        for index in np.flatnonzero(in_block).tolist():
            is_shared = self._shared(pages[index], self._partners(pages, index))
            is_deleted = is_shared | _outside_article_mask(
                pages[index].table, is_shared
            )
            if is_deleted.any():
                deletions.append(
                    (pages[index].digest, is_deleted, int(is_shared.sum()))
                )
        return rows_to_columns(("digest", "deleted", "shared"), deletions)

    def _partners(self, pages: list[_Outline], index: int) -> list[_Outline]:
        """Rank same-host neighbours by longest common path prefix, then distance, then position."""
        page = pages[index]
        if page.host is None:
            return []
        indices = (
            index + sign * step for step in range(1, self.reach + 1) for sign in (-1, 1)
        )
        neighbours = [
            pages[i]
            for i in indices
            if 0 <= i < len(pages) and pages[i].host == page.host
        ]
        return sorted(
            neighbours, key=lambda other: -len(commonprefix([page.path, other.path]))
        )

    def _shared(self, page: _Outline, neighbours: list[_Outline]) -> np.ndarray:
        outside_article = page.table["zone"] != Zone.ARTICLE
        alignments = _align_non_duplicates(page, neighbours)
        if not alignments:
            return np.zeros(len(outside_article), bool)
        shared_by_all = np.all(alignments, axis=0) & (len(alignments) >= self.reach)
        return alignments[0] & (outside_article | shared_by_all)


def _align_non_duplicates(
    page: _Outline, neighbours: list[_Outline]
) -> list[np.ndarray]:
    """Return a mask of shared lines for each neighbour that is not a duplicate of the page.

    A neighbour is a duplicate if it has the same title (unless all neighbours do), or if it shares
    most of the text that the least similar neighbour does not.
    """
    lines = page.table
    different_title = [other for other in neighbours if other.title != page.title]
    sizes = lines["size"] * (lines["zone"] != Zone.FURNITURE)
    overlap_limit = sizes.sum() * (
        1 if different_title else _DUPLICATE_OVERLAP_THRESHOLD
    )
    neighbour_hashes = (other.table["hash"] for other in different_title or neighbours)
    alignments = (
        longest_common_subsequence(lines["hash"], hashes) for hashes in neighbour_hashes
    )
    candidates = [mask for mask in alignments if sizes @ mask < overlap_limit]
    unique_sizes = sizes * ~min(candidates, key=sizes.dot) if candidates else sizes
    return [
        mask
        for mask in candidates
        if unique_sizes @ mask < _DUPLICATE_OVERLAP_THRESHOLD * unique_sizes.sum()
    ]


def _outside_article_mask(lines: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
    """Flag lines outside the smallest element with the unshared headlines and most of the text."""
    is_content = ~is_shared & (lines["zone"] != Zone.FURNITURE)
    headlines = np.flatnonzero(is_content & lines["headline"])
    if not len(headlines):
        return np.zeros(len(lines), bool)
    first = headlines[0]
    depths = lines["depth"].astype(np.int64)
    before, after = (
        np.minimum.accumulate(side)
        for side in (depths[first:0:-1], depths[first + 1 :])
    )
    ancestor_depths = np.concatenate([before[::-1], [depths.max()], after])
    sizes = lines["size"] * (is_content & ~lines["headline"])
    cum_sizes = np.cumsum(np.bincount(ancestor_depths, sizes))
    article_depth = min(
        np.argmax(2 * cum_sizes >= cum_sizes[-1]), ancestor_depths[headlines].min()
    )
    return is_content & (ancestor_depths < article_depth)


def _split_url(url: str) -> tuple[str | None, str]:
    try:
        parts = urlsplit(url.strip())
        return parts.hostname, f"{parts.path}?{parts.query}"
    except ValueError:
        return None, ""


def extract_main_text(pages: DataFrame, differ: PageDiffer = PageDiffer()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    Text blocks are joined in page order by two line feeds. ``shared_lines`` counts the lines
    removed by diffing, and ``marked_lines`` those removed based on markup alone.

    Null or empty ``html`` produces empty text, and long pages are never truncated. A page has no
    neighbours if its host cannot be parsed or has no other pages. Duplicate rows and identical
    pages on a host are compared once and get the same text. Other columns are ignored, and empty
    input returns no rows. Pages are paired with a range-partitioned sort that carries line hashes,
    so a large host is spread across all tasks.
    """
    sources = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_utf8("url").alias("address"),
        sanitize_utf8("html"),
    )
    schema = "page_id long, url string, digest binary, lines array<string>"
    lines = map_texts(sources, "html", differ.lines, schema)
    deletions = materialise_result(_find_boilerplate_lines(sources, differ)).hint(
        "shuffle_hash"
    )
    joined = lines.join(deletions, "digest", "left")

    remaining_lines = zip_with(
        "lines",
        coalesce("deleted", array()),
        lambda line, is_deleted: when(~is_deleted.eqNullSafe(True), line),
    )
    return (
        joined.withColumn("left", array_compact(remaining_lines))
        .withColumn("text", array_join("left", "\n\n"))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            zeroifnull("shared").alias("shared_lines"),
            (size("lines") - size("left") - zeroifnull("shared")).alias("marked_lines"),
        )
    )


def _find_boilerplate_lines(sources: DataFrame, differ: PageDiffer) -> DataFrame:
    """Return the ``digest`` and per-line deletion mask of each distinct page that loses lines."""
    schema = "digest binary, host string, path string, title long, lines binary"
    outlines = (
        map_texts(sources.select("address", "html"), "html", differ.outlines, schema)
        .groupBy("digest")
        .agg(*(F.min(name).alias(name) for name in _Outline._fields[1:]))
    )
    ordered = with_row_index(outlines, ["host", "path", "digest"], _Outline._fields)
    first_block, last_block = (
        floor((col("row_index") + offset) / differ.block_size)
        for offset in (-differ.reach, differ.reach)
    )
    blocks = ordered.withColumn("block", explode(sequence(first_block, last_block)))
    schema = "digest binary, deleted array<boolean>, shared int"
    return map_groups(blocks, ["block"], differ.compare, schema)
