"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import table, values
from tests.llm.corpus import DOCUMENTS, LABELS, documents, make_junk_text, make_prose

CLEAN_DOCS = [
    (n, make_prose(n, 1 + n % 5, 10 + n), "en" if n % 4 else "de", f"source{n % 3}")
    for n in range(200)
]
JUNK_DOCS = [(n, make_junk_text(n), "en", "source0") for n in range(200, 280)]
ONE_LINE = make_prose("one line", 1, 300)


def write_inputs(spark, input_dir, docs_df, labels):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, LABELS, labels).write.parquet(f"{input_dir}/labels.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    edge_cases = [
        (300, CLEAN_DOCS[3][1]),
        (301, f"{make_prose('own', 2)}\n{CLEAN_DOCS[4][1]}"),
        (302, ONE_LINE),
    ]
    edge_cases += [(302, ONE_LINE), (303, f"{ONE_LINE} More."), (304, None), (305, "")]
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [(row[0], 0) for row in JUNK_DOCS]
    docs_df = documents(
        spark,
        [*CLEAN_DOCS, *JUNK_DOCS, *edge_cases, (None, make_prose("long", 300, 40))],
    )
    write_inputs(spark, tmp_path, docs_df, labels)

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    _, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert values(filtered_df, "doc_id") == [*range(200), 300, 301, 302, 302, 303, None]
    assert values(line_deduped_df, "doc_id") == [*range(200), 301, 302, 302, 303, None]
    unique_text = make_prose("own", 2)
    assert values(line_deduped_df.filter("doc_id = 301"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    assert values(doc_deduped_df, "doc_id") == [*range(200), 301, 302, None]
    assert 60 < mixed_df.count() < 180
    token_counts = [
        (doc_id, len(ids_of(text)))
        for doc_id, text in values(mixed_df, "doc_id", "text")
    ]
    assert (
        values(packed_df.groupBy("doc_id").agg(F.sum("length").alias("n")))
        == token_counts
    )

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    assert values(spark.read.parquet(f"{tmp_path}/out/pieces")) == values(
        packed_df.drop("ids")
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/out/sequences")
    assert sum(values(sequences_df, "n_tokens")) == sum(
        count for _, count in token_counts
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_inputs(spark, tmp_path, table(spark, DOCUMENTS, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
