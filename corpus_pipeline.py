"""Pipeline that turns raw documents into packed training sequences using ``stopclock.llm``.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. Every stage except the last preserves its input columns, whatever their names.

Texts are never truncated, and empty input produces empty output in every stage. The first stage
drops null and blank texts. If passed directly to a later stage, they are left unchanged, sampled
like the rest of their stratum, and packed as just the EOS token. A null id, source or language is
treated as a regular value. Ties are broken by the smallest id. Duplicate rows are kept or dropped
together in every stage except the third, which deduplicates them.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stopclock.llm import line_windows, minhash, mixing, packing, quality, queries
from stopclock.llm.workspace import materialise_result, workspace
from stopclock.runtime.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model, including null and blank texts."""
    model = queries.train_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become empty."""
    deduped_df = line_windows.drop_repeated_windows(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster with 80% 5-word shingle similarity."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, threshold=0.8)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the words, balanced by source, language and topic. Null is its own stratum."""
    return mixing.mix(docs, queries.corpus_margins(), mixing.word_count(col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.table(spark, sf_dir, "documents")
    with workspace(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise_result(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the packed sequences and the position of each document chunk within them."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the tables sequences and pieces"
    )
    options = parser.parse_args(arguments)
    pieces_df = run(session_builder("corpus-pipeline").getOrCreate(), options.tables)
    packing.assemble_sequences(pieces_df, queries.SEQUENCE_TOKENS).write.parquet(
        f"{options.output}/sequences"
    )
    pieces_df.drop("ids").write.parquet(f"{options.output}/pieces")


if __name__ == "__main__":
    main()
