"""Tests for the corpus pipeline. All low-quality, toxic and contaminated texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
ITEM = random_text("item", 30)
PASSAGE = random_text("passage", 55)

CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(30)} | {
    30: f"{random_text(30, 80)} {PASSAGE}",
    None: random_text("id", 80),
}
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 80).replace(" ", "## ") for doc_id in range(100, 115)
}
TOXIC_DOCS = {doc_id: f"{random_text(doc_id, 80)} nitwit" for doc_id in range(200, 215)}
INJECTED_DOCS = {
    300: None,
    301: "",
    302: CLEAN_DOCS[1],
    303: replace_words(CLEAN_DOCS[2], 40),
    304: f"{random_text('before', 40)} {PASSAGE} {random_text('after', 40)}",
    305: PASSAGE,
    306: f"{random_text('leak', 80)} {ITEM}",
    307: " ".join(f"w{i}x" for i in range(150_000)),
}


def write_tables(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    docs_df = with_conflicting_columns(
        table(spark, documents, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "'mine' AS removed_words")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, [(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
    ]
    documents = [
        (
            doc_id,
            text,
            None,
            "ab"[doc_id % 2] if doc_id else None,
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS
        if doc_id and doc_id % 5
    ]
    data_dir = write_tables(spark, tmp_path, documents, [*labels, (5, None, None)])
    mix_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    input_ids = {doc_id for doc_id, _ in texts}
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES,
        [{*LOW_QUALITY_DOCS, *TOXIC_DOCS, 300, 301}, {302, 303}, {305}, {306}],
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{name}")
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        assert (
            stage_df.dtypes == input_dtypes
            and input_ids - rows_by_id.keys() == removed_ids
        )
        input_ids = set(rows_by_id)
    assert stage_df.count() == len(rows_by_id)
    assert rows_by_id[
        304
    ].text == f"{random_text('before', 40)} {random_text('after', 40)}" and rows_by_id[
        304
    ].n_chars == len(
        rows_by_id[304].text
    )
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())

    sampled_rows = mix_df.collect()
    assert sampled_rows and all(
        row[:-2] == rows_by_id[row.doc_id] for row in sampled_rows
    )
    assert sampled_rows[0][5:-2] == (*support.CONFLICTING_COLUMNS, "mine")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, None),
    (None, CLEAN_DOCS[0]),
    (4, CLEAN_DOCS[4]),
    (4, CLEAN_DOCS[4]),
    (4, CLEAN_DOCS[5]),
]
# Expected output of each stage when run in isolation on EDGE_CASE_ROWS.
EXPECTED_ROWS_BY_STAGE = {
    "quality_classifier": EDGE_CASE_ROWS[4:],
    "jaccard_join": EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[6:],
    "substring_dedup": EDGE_CASE_ROWS,
    "decontamination": EDGE_CASE_ROWS,
    "source_mixing": EDGE_CASE_ROWS[4:],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_blanks_and_duplicates_in_isolation(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(
        spark, tmp_path, [(*row, None, None, None) for row in EDGE_CASE_ROWS], []
    )
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_words"),
        [(*row, "mine") for row in EXPECTED_ROWS_BY_STAGE[name]],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
