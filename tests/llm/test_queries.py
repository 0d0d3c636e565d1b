"""Tests for queries on the sample tables against reference SQL, brute force or held-out labels."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from stopclock.llm import queries, queries_sql
from tests.building import values
from tests.llm.corpus import cosines, smallest_reachable


def read_column(data_dir, table_name, column_name):
    """Return a column's values sorted by the table's zero-based ID column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.duplicate_documents]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_result = connection.sql(getattr(queries_sql, query.__name__.upper())).order(
            "doc_id"
        )
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert query(spark, data_dir).toArrow().sort_by("doc_id").to_pylist() == expected


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    similarities = cosines(read_column(data_dir, "embeddings", "embedding"))
    ground_truth = {
        (q, n)
        for q in range(0, len(similarities), 50)
        for n in np.argsort(-similarities[q])[1:6]
    }
    actual = values(queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id")
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.9 * len(ground_truth)


def test_duplicate_embeddings_match_brute_force(spark, data_dir):
    labels = read_column(data_dir, "embeddings", "label")
    is_similar = cosines(read_column(data_dir, "embeddings", "embedding")) >= 0.93
    adjacency = is_similar & np.equal.outer(labels, labels)
    actual = values(queries.duplicate_embeddings(spark, data_dir))
    assert [row[1:3] for row in actual] == list(
        zip(adjacency.sum(1) - 1, smallest_reachable(adjacency))
    )


def test_main_texts_match_article_content(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    actual = values(queries.main_texts(spark, data_dir), "page_id", "text")
    assert actual == list(
        enumerate(map(extract_article, read_column(data_dir, "pages", "html")))
    )


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    scored_df = queries.document_quality(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
    (_, false_positive_rate), (_, true_positive_rate) = values(
        labelled_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.1 and true_positive_rate >= 0.98


def test_checksums_and_shards_cover_all_document_tokens(spark, data_dir, ids_of):
    token_ids = [
        np.array(ids_of(text), "<u4")
        for text in read_column(data_dir, "documents", "text")
    ]
    chunks = queries.packed_documents(spark, data_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids))
    assert sum(values(queries.training_order(spark, data_dir), "n_tokens")) == sum(
        map(len, token_ids)
    )


def test_mixed_documents_contain_target_fraction_of_words(spark, data_dir):
    total_words = sum(
        len(text.split()) for text in read_column(data_dir, "documents", "text")
    )
    sampled_words = sum(values(queries.mixed_documents(spark, data_dir), "n_tokens"))
    assert sampled_words == pytest.approx(0.6 * total_words, rel=0.1)
