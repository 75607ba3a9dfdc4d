"""Tests that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import run_analysis_query
from tonemill.plans import evaluation, vocabulary


@pytest.fixture(params=["sample", "generated"])
def folder(request, sample, generated) -> str:
    return sample if request.param == "sample" else str(generated / "sf0.1")


def test_distinct_term_counts_are_within_five_percent(spark, folder):
    query = """SELECT date_trunc('month', posted_at)::DATE AS month_start, gram_size, list(term)
        FROM reviews JOIN terms ON origin = 'reviews' AND id = review_id
        WHERE posted_at IS NOT NULL GROUP BY ALL"""
    estimates = sorted(vocabulary.approx_distinct_terms(spark, folder).collect())
    seen_terms = defaultdict(set)
    for row, (month, gram_size, terms) in zip(
        estimates, sorted(run_analysis_query(folder, query)), strict=True
    ):
        seen_terms[gram_size].update(terms)
        assert row[:3] == (month, gram_size, len(terms))
        assert row[3:] == pytest.approx(
            (len(set(terms)), len(seen_terms[gram_size])), rel=0.05, abs=3
        )


def test_frequent_terms_include_all_common_terms_and_exclude_rare_terms(spark, folder):
    estimates = vocabulary.approx_frequent_terms(spark, folder).collect()
    query = "SELECT label, list(term) FROM terms WHERE origin = 'reviews' AND label IN (0, 1) GROUP BY label"
    for label, terms in run_analysis_query(folder, query):
        counts, total = Counter(terms), len(terms)
        rows = [row for row in estimates if row.label == label]
        assert {row.term for row in rows} >= {
            term for term in counts if counts[term] >= total / 1000
        }
        for row in rows:
            assert row.total_count == total
            assert (
                counts[row.term]
                >= total / 2000
                >= abs(row.approx_count - counts[row.term])
            )


def test_quantiles_are_observed_margins_within_one_percent_rank_error(spark, folder):
    query = """SELECT coalesce(rating, -1), list(margin ORDER BY margin)
        FROM scored_reviews WHERE stem_count > 0 GROUP BY ALL"""
    margins = dict(run_analysis_query(folder, query))
    rows = evaluation.approx_margin_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (r, p) for r in sorted(margins) for p in (5, 25, 50, 75, 95)
    ]
    for rating, percentile, count, margin in rows:
        min_rank = bisect_left(margins[rating], margin) + 1
        max_rank = bisect_right(margins[rating], margin)
        tolerance = count / 100 + 1
        assert count == len(margins[rating]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
