"""Queries that run each operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm import (
    decontamination,
    html_extraction,
    importance_resampling,
    jaccard_join,
    language_id,
    mixing,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    token_store,
    url_filter,
    warc,
)
from tonemill.llm.token_ids import Encoding
from tonemill.operators.relational import literal_dataframe, project
from tonemill.storage import resolve_output_folder

# Labels map to three grades: junk, well-formed but toxic, and clean.
JUNK, TOXIC, CLEAN = range(3)

SOURCE_WEIGHTS = (1, 2, 3)

RESAMPLING = importance_resampling.SamplingConfig(percent=25, min_words=20, seed=7)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for the named query. It expects the tables to be registered as views."""
    return (files("tonemill.llm") / "sql" / f"{query_name}.sql").read_text("utf-8")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.8."""
    return jaccard_join.near_duplicate_classes(read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return html_extraction.extract_main_text(read(spark, folder, "pages"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy, and the current policy's result."""
    metrics = quality_rules.compute_quality_metrics(read(spark, folder, "documents"))
    results = project(
        quality_rules.apply_policy(metrics),
        "*",
        base_failed=f"NOT {quality_rules.BASE_POLICY.keeps()}",
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each policy and rule, count the additional documents and words that would be kept without the rule."""
    return quality_rules.ablate_rules(
        quality_rules.compute_quality_metrics(read(spark, folder, "documents"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix from ``build_mix_config``."""
    return build_mix_config(read(spark, folder, "documents")).usage()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain part of a benchmark item, and report which items match and how closely."""
    flagged = decontamination.flag_contaminated(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    item_exprs = {
        "n_items": "bigint(size(item_ids))",
        "items": "array_join(CAST(item_ids AS ARRAY<STRING>), ',')",
    }
    return project(
        flagged,
        "doc_id",
        "contaminated",
        **item_exprs,
        min_edits="min_edits",
        match_chars="match_chars",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text by removing paragraphs and 50-word passages that occur in an earlier document."""
    deduplicated = substring_dedup.remove_duplicate_passages(
        read(spark, folder, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "removed_words > 0 AS has_repeats", "removed_words", "text"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the rule applied from ``URL_RULES``, and the verdict."""
    rules = url_filter.hash_rules(
        literal_dataframe(spark, URL_RULES, "host STRING, path STRING, verdict STRING")
    )
    classified = url_filter.classify_urls(read(spark, folder, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, the probability that it is clean, and whether it is kept."""
    graded = quality_classifier.grade_documents(
        read(spark, folder, "documents"), train_quality_model(spark, folder), CLEAN
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the pages as WARC in the output folder, fetch every URL through the index, and return record metadata."""
    pages = read(spark, folder, "pages")
    records = warc.write_archive(pages, resolve_output_folder(spark, output)).fetch(
        pages
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, with a quarter of the documents ``held_out`` from training."""
    held_out_expr = "nvl(crc32(string(doc_id)) % 4 = 2, false)"
    docs = project(
        read(spark, folder, "documents"),
        "doc_id",
        "text",
        "lang",
        held_out=held_out_expr,
    )
    models = language_id.train_language_models(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), models).drop("text")


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as target, its score, and its rank if sampled."""
    docs = read(spark, folder, "documents")
    importance = importance_resampling.fit_importance(
        docs, read(spark, folder, "benchmark")
    )
    return importance_resampling.rank_documents(docs, importance, RESAMPLING)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's distance to the other sources in its language, and its most overrepresented terms."""
    return source_divergence.audit_sources(read(spark, folder, "documents"))


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids to the output folder, then read them back for each document's offset, token count and checksum.

    ``tokenizers`` is the local folder containing ``TOKENIZER_FILE``; it defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoding = Encoding.from_file(path, END_ID, wordwise=True)
    store = token_store.write_tokens(
        read(spark, folder, "documents"), resolve_output_folder(spark, output), encoding
    )
    return project(
        store.scan(),
        "doc_id",
        "start",
        n_tokens="length(ids) DIV 4",
        ids_crc32="crc32(ids)",
    )


def train_quality_model(
    spark: SparkSession, folder: str
) -> quality_classifier.OrdinalModel:
    """Train the quality classifier on the folder's labels, ignoring those too incomplete to map to a grade."""
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {TOXIC} WHEN quality > toxic THEN {CLEAN} END"
    ratings = project(read(spark, folder, "labels"), "doc_id", grade=grade_expr)
    return quality_classifier.fit_ordinal_model(
        read(spark, folder, "documents"), ratings
    )


def build_mix_config(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    sizes = mixing.measure_documents(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
