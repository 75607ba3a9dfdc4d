import html
import re

import duckdb
import pytest

from tests.support import assert_same_rows
from tonemill.llm import queries


@pytest.fixture
def folder(generated) -> str:
    return str(generated / "sf0.01")


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "labels", "benchmark"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).fetchall()


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_classes", "url_verdicts", "archived_pages", "source_divergences"],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_same_rows(
        getattr(queries, name)(spark, folder),
        run_duckdb_query(folder, queries.get_reference_sql(name)),
    )


def test_main_texts_match_article_content(spark, folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        (page_id, extract_article(page))
        for page_id, page in run_duckdb_query(folder, "SELECT page_id, html FROM pages")
    ]
    assert_same_rows(
        queries.main_texts(spark, folder).select("page_id", "text"), expected
    )


def test_contamination_flags_only_documents_containing_benchmark_items(spark, folder):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    contaminated_df = queries.benchmark_contamination(spark, folder).filter(
        "contaminated"
    )
    assert_same_rows(
        contaminated_df.select("doc_id"), run_duckdb_query(folder, reference_sql)
    )


def test_rule_verdicts_agree_with_quality_labels(spark, folder):
    labels = dict(run_duckdb_query(folder, "SELECT doc_id, quality FROM labels"))
    rows = queries.rule_verdicts(spark, folder).collect()
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_identifies_language_of_held_out_documents(spark, folder):
    languages = dict(run_duckdb_query(folder, "SELECT doc_id, lang FROM documents"))
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(languages) < 0.3
    assert sum(row.lang_pred == languages[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )
