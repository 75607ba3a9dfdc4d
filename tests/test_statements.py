"""Every job that has a DuckDB statement must return that statement's columns and rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_statement
from tonemill import catalog, crosscheck

JOBS = catalog.discover_jobs()
STATEMENTS = crosscheck.load_statements()

# Together, these jobs cover every operator that has a fallback strategy for oversized tables.
JOBS_BEYOND_LIMITS = [
    "remove_stop_words",
    "stem_rule_usage",
    "translate_lexicon",
    "bigram_polarity_lexicon",
    "term_presence_vectors",
    "classify_comments",
    "explain_comment_predictions",
    "compare_model_with_lexicons",
    "rating_text_disagreements",
    "reviewer_polarity_profiles",
    "merge_lexicon_counts",
    "refresh_corpus_lexicon",
    "stream_complaint_bursts",
    "stream_business_scoreboard",
]
CASES = [
    (name, data) for data in ("sample", "empty", "generated") for name in STATEMENTS
]
CASES += [(name, "beyond limits") for name in JOBS_BEYOND_LIMITS]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, spark_beyond_limits, sample, empty, generated
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since a single small job leaves most cores idle."""
    scenarios = {
        "sample": (spark, sample),
        "empty": (spark, empty),
        "generated": (spark, str(generated / "sf0.001")),
        "beyond limits": (spark_beyond_limits, sample),
    }

    def run_case(name: str, data: str) -> tuple:
        session, folder = scenarios[data]
        result_df = JOBS[name](session, folder)
        return (result_df.dtypes, result_df.collect()), run_statement(
            folder, STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_duckdb_statement(outcomes, name, data):
    (columns, rows), (expected_columns, expected_rows) = outcomes[name, data].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or data != "sample"
