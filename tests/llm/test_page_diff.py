"""Tests for HTML parsing and diff-based main text extraction. All pages are synthetic."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopclock.llm.markup import Page, Zone
from stopclock.llm.page_diff import (
    PageDiffer,
    longest_common_subsequence,
    extract_main_text,
)
from tests.building import table, values
from tests.llm.corpus import PAGES, make_prose, make_sentence, with_conflicting_columns

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def extract_page_texts(spark, pages, **settings):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES, rows)), PageDiffer(**settings)
    )
    return [text for _, text in values(result_df, "page_id", "text")]


def make_unstructured_page(section, lines, title=""):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    blocks = [
        "Site name",
        f"Menu of {section}",
        *lines,
        f"Notice of {section}",
        "All rights",
    ]
    return f"<title>{title or lines[0]}</title>" + "".join(
        f"<div>{b}</div>" for b in blocks
    )


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    subsequence = np.array(left, int)[
        longest_common_subsequence(np.array(left, int), np.array(right, int))
    ]
    remaining = iter(right)
    assert len(subsequence) == lcs_length(0, 0) and all(
        item in remaining for item in subsequence
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<P>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600;", ["a bc d &lt; 😀"]),
        ("a<p>b<br>c<br> <br>d", ["a", "b c", "d"]),
        ('<script>x="</p><p>"</script><!-- <p>x --><style>p{}</style>1 < 2', ["1 < 2"]),
        (
            '<p title="a>b">one<p class=ad>x<p>two <span hidden>x</span>three',
            ["one", "two three"],
        ),
        (
            "<header>x</header><nav><p>x</nav><form>x</form><li><a href=/>x</a><li>a",
            ["a"],
        ),
        (
            '<div class="has-sidebar"><p>a<div id="comments"><article>x</article></div>b',
            ["a", "b"],
        ),
        ("<svg/><table><tr><td>a<td>b</table></div>c<div class='", ["a", "b", "c"]),
        ("a&#" + "9" * 5000 + ";<!-- never closed <p>x", ["a\ufffd"]),
    ],
    ids=[
        "text",
        "breaks",
        "code",
        "attributes",
        "furniture",
        "classes",
        "unclosed",
        "reference",
    ],
)
def test_visible_lines(html, lines):
    assert [
        line.text for line in Page(html).lines if line.zone != Zone.FURNITURE
    ] == lines


def test_diffing_removes_section_templates_without_markup_hints(spark):
    articles = [make_prose(n, 3).split("\n") for n in range(90)]
    pages = [
        (
            f"https://host{n % 2}.example/s{n % 9}/{n}",
            make_unstructured_page((n % 2, n % 9), lines),
        )
        for n, lines in enumerate(articles)
    ]
    actual = extract_page_texts(spark, pages, use_markup=False, block_size=7)
    assert actual == ["\n\n".join(lines) for lines in articles]


def test_duplicate_pages_keep_content_and_hosts_are_diffed_separately(spark):
    story = make_prose("story", 12).split("\n")
    other_story = [make_sentence("other")]
    pages = [
        (f"http://a.example/1?copy={n}", make_unstructured_page(1, story))
        for n in range(20)
    ]
    pages += [
        ("http://a.example/1?print", make_unstructured_page(1, [*story, "Printed"])),
        (
            "http://a.example/1?renamed",
            make_unstructured_page(1, [*story, "Renamed"], "Another title"),
        ),
        ("http://a.example/2", make_unstructured_page(1, other_story)),
        ("http://b.example/2", make_unstructured_page(1, other_story)),
    ]
    *duplicates, print_text, renamed_text, same_host_text, other_host_text = (
        extract_page_texts(spark, pages)
    )
    assert (
        set(duplicates) == {"\n\n".join(story)}
        and print_text == f"{duplicates[0]}\n\nPrinted"
    )
    assert renamed_text == f"{duplicates[0]}\n\nRenamed"
    assert same_host_text == other_story[0] and other_host_text.startswith(
        "Site name\n\nMenu"
    )


def test_removes_text_common_to_all_reference_pages_but_keeps_shared_quotation(spark):
    def make_page(n):
        quotation = "<p>A shared quotation.</p>" if n in (3, 4) else ""
        article = f"<h1>Title {n}</h1><p>{make_sentence(n)}</p>{quotation}<p>Tell your friends!</p>"
        return (
            f"http://a.example/{n}",
            f"<div>Advert {n}</div><article>{article}</article>",
        )

    actual = extract_page_texts(spark, list(map(make_page, range(8))))
    assert actual[0] == f"Title 0\n\n{make_sentence(0)}"
    assert actual[3] == f"Title 3\n\n{make_sentence(3)}\n\nA shared quotation."


def test_keeps_passage_in_consecutive_articles_if_absent_from_distant_reference_page(
    spark,
):
    def make_blocks(n):
        return [
            f"Title {n}",
            make_sentence(n),
            *(["A widely quoted passage."] if 2 <= n <= 6 else []),
        ]

    pages = [
        (f"http://a.example/{n}", f"<article>{'<p>'.join(make_blocks(n))}")
        for n in range(9)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(make_blocks(n)) for n in range(9)
    ]


def test_removes_unmarked_ads_and_comments_outside_headline_container(spark):
    def make_page(n):
        sections = "".join(
            f"<div><h2>Part {n}.{k}</h2>{make_sentence(10 * n + k)}</div>"
            for k in (1, 2)
        )
        body = f"<div class=b><h1>Title {n}</h1>{sections}<ul><li>Item {n}</ul></div>"
        comments = (
            f"<div class=c><h3>Reader {n}</h3><p>{make_sentence(-n - 100)}</p></div>"
        )
        return (
            f"http://a.example/{n}",
            f"<h1>Site</h1><div><div>Buy {n}</div>{body}{comments}</div>",
        )

    expected_blocks = [
        "Title 1",
        "Part 1.1",
        make_sentence(11),
        "Part 1.2",
        make_sentence(12),
        "Item 1",
    ]
    assert extract_page_texts(spark, list(map(make_page, range(3))))[1] == "\n\n".join(
        expected_blocks
    )


def test_returns_text_for_every_edge_case_row(spark):
    lines = [f"line {n}" for n in range(40_000)]
    rows = [
        (1, None, "<p>é😀"),
        (2, "http://[", "a"),
        (3, "http://a.example", None),
    ] * 2
    rows += [
        (None, "http://a.example/", ""),
        (4, "http://a.example/long", "<p>".join(lines)),
    ]
    actual = values(
        extract_main_text(table(spark, PAGES, rows)), "page_id", "text", "n_chars"
    )
    long_text = "\n\n".join(lines)
    duplicate_rows = sorted([(1, "é😀", 2), (2, "a", 1), (3, "", 0)] * 2)
    assert actual == [*duplicate_rows, (4, long_text, len(long_text)), (None, "", 0)]
    assert extract_page_texts(spark, []) == []
