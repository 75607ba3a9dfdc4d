"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns,
including any extra ones. Nulls in any column, texts of any length and duplicate rows are supported, and
empty input produces empty output. Ties are broken by ascending ``doc_id`` (nulls last) and then by row
content, so results are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tonemill.llm import (
    decontamination,
    jaccard_join,
    quality_classifier,
    queries,
    substring_dedup,
)
from tonemill.operators.relational import unique_column_name
from tonemill.storage import resolve_output_folder, scratch_scope, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents that a classifier trained on ``labels`` marks as junk or toxic."""
    return quality_classifier.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.CLEAN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, update ``n_chars``, and drop texts emptied as a result."""
    removed_count_col = unique_column_name(docs, "removed_words")
    deduped_df = substring_dedup.remove_duplicate_passages(
        docs, count_column=removed_count_col
    )
    n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduped_df.filter(f"{removed_count_col} = 0 OR text <> ''")
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain part of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample (up to three per document) with its ``epoch`` and position (``mix_offset``)."""
    return queries.build_mix_config(docs).documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes a Parquet table named after it to the output directory, and the next stage reads
    that table. A stage's scratch tables are deleted as soon as its output is written.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
