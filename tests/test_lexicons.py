from collections import Counter, defaultdict

import pytest

from tests import brute_force, sample_data
from tests.support import (
    run_analysis_query,
    assert_same_rows,
    expected_rows,
    read_output_lines,
)
from tonemill import Locations
from tonemill.operators.lexicon import score_terms
from tonemill.operators.relational import literal_dataframe
from tonemill.plans import lexicons, translation

COUNTS = [("nice", 5, 1), ("good", 6, 0), ("food", 3, 3), ("bad", 0, 6), ("rare", 4, 1)]
SCORES = {"nice": 1.836501, "good": 0.777608, "food": -0.485427, "bad": -1.263034}


def test_scores_are_unsmoothed_and_totals_exclude_rare_terms(spark):
    scored_df = score_terms(
        literal_dataframe(spark, COUNTS, "term STRING, n_pos BIGINT, n_neg BIGINT")
    )
    assert_same_rows(scored_df.select("term", "score"), SCORES.items(), tolerance=1e-6)


def test_swapping_classes_negates_scores(spark):
    scored_df = score_terms(
        literal_dataframe(spark, COUNTS, "term STRING, n_neg BIGINT, n_pos BIGINT")
    )
    assert_same_rows(
        scored_df.selectExpr("term", "-score"), SCORES.items(), tolerance=1e-6
    )


def test_large_counts_do_not_overflow(spark):
    counts = [
        (term, n_pos * 10**13, n_neg * 10**13) for term, n_pos, n_neg in COUNTS[:4]
    ]
    scored_df = score_terms(
        spark.createDataFrame(counts, "term STRING, n_pos BIGINT, n_neg BIGINT")
    )
    assert_same_rows(scored_df.select("term", "score"), SCORES.items(), tolerance=1e-6)


def test_induced_lexicon_is_written_in_descending_score_order(
    spark_beyond_limits, sample, tmp_path
):
    induced = lexicons.induce_polarity_lexicon(
        spark_beyond_limits, sample, str(tmp_path)
    ).collect()
    lines = [line.split("\t") for line in read_output_lines(tmp_path / "lexicon")]
    sorted_rows = sorted(induced, key=lambda row: (-row.score, row.term))
    assert [(term, float(score)) for term, score in lines] == [
        (row.term, row.score) for row in sorted_rows
    ]


def test_translation_writes_lexicon_and_quarantines_invalid_lines(
    spark, sample, tmp_path
):
    translation.translate_lexicon(spark, sample, str(tmp_path))
    assert read_output_lines(tmp_path / "lexicon") == [
        '"""вкусната"" "\t3.0\t1\t0',
        "отличн\t2.0\t9\t1",
        '"а\tб"\t0.0\t1\t1',
        "много ужасн\t-1.0\t2\t6",
        "отличн\t-1.0\t6\t3",
        "студен\t-2.0\t1\t7",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_no"),
        [(2,), (5,), (6,), (7,)],
    )


def test_invalid_lexicon_lines_are_quarantined(spark, sample, tmp_path):
    lexicons.load_lexicons(spark, sample, str(tmp_path))
    expected = [
        (line, "bad_score") for line in ("вкусн\t0,5", "бавнот\tNaN", "мръсн\t1e999")
    ]
    expected += [("", "no_score"), ("мястот", "no_score")]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_text", "reason"),
        expected,
    )


def test_category_lexicons_use_only_reviews_in_category(spark, sample, tmp_path):
    businesses = brute_force.get_latest_records(sample_data.TABLES["business_dump"])
    occurrences = defaultdict(list)
    query = """SELECT business_id, term, label FROM reviews JOIN stems ON id = review_id
        WHERE origin = 'reviews' AND label IS NOT NULL"""
    for business_id, term, label in run_analysis_query(sample, query):
        if business_id in businesses and businesses[business_id].category:
            occurrences[businesses[business_id].category].append((term, label))
    expected = [
        (category, *row)
        for category, pairs in occurrences.items()
        for row in brute_force.lexicon(pairs)
    ]

    assert_same_rows(
        lexicons.category_polarity_lexicons(spark, sample, str(tmp_path)), expected
    )
    assert (tmp_path / "lexicons" / "category=007").is_dir()


def test_merge_lexicon_counts_is_incremental_and_idempotent(spark, sample, tmp_path):
    reviews = sample_data.TABLES["reviews"]
    output = str(tmp_path / "out")
    first_batch = sample_data.write_tables(tmp_path / "first", reviews=reviews[::2])
    sample_data.write_table(tmp_path / "second.parquet", "reviews", reviews[1::2])
    files = {
        "reviews": f"{tmp_path}/second.parquet",
        "rated_texts": f"{tmp_path}/gone.parquet",
    }

    lexicons.merge_lexicon_counts(spark, first_batch, output)
    for _ in range(2):
        merged_df = lexicons.merge_lexicon_counts(
            spark, Locations(sample, files), output
        )
        expected = [row[:4] for row in expected_rows(sample, "merge_lexicon_counts")]
        assert_same_rows(merged_df.drop("added_count", "is_new"), expected)
    with pytest.raises(ValueError, match="already holds these rows, as batch 1"):
        lexicons.merge_lexicon_counts(spark, first_batch, output)


def test_refresh_merges_into_previous_lexicon(spark, tmp_path):
    for word in ("първо", "второ"):
        folder = sample_data.write_tables(
            tmp_path / word, rated_texts=[(1, "train", 5, f"{word} " * 6)]
        )
        refreshed_df = lexicons.refresh_corpus_lexicon(spark, folder, f"{tmp_path}/out")
    statuses = dict(refreshed_df.select("term", "status").collect())
    assert (statuses["първо"], statuses["второ"]) == ("kept", "inserted")


def test_refresh_is_idempotent(spark, sample, tmp_path):
    for _ in range(2):
        refreshed_df = lexicons.refresh_corpus_lexicon(spark, sample, str(tmp_path))
        assert_same_rows(refreshed_df, expected_rows(sample, "refresh_corpus_lexicon"))


@pytest.mark.parametrize("data", ["sample", "generated"])
def test_propagation_matches_brute_force(
    spark, spark_beyond_limits, sample, generated, data
):
    session, folder = (
        (spark_beyond_limits, sample)
        if data == "sample"
        else (spark, f"{generated}/sf0.001")
    )
    seeds = dict(
        run_analysis_query(
            folder, "SELECT term, score FROM lexicons WHERE lexicon = 'corpus'"
        )
    )
    graph = defaultdict(Counter)
    for (bigram,) in run_analysis_query(
        folder, "SELECT term FROM terms WHERE origin = 'reviews' AND gram_size = 2"
    ):
        for term, neighbour in (bigram.split(), bigram.split()[::-1]):
            if term != neighbour and term not in seeds:
                graph[term][neighbour] += 1

    scores = seeds
    for _ in range(10):
        scores = seeds | {
            term: sum(
                weight * scores.get(neighbour, 0.0)
                for neighbour, weight in edges.items()
            )
            / edges.total()
            for term, edges in graph.items()
        }
    expected = [
        (term, len(edges), len(edges.keys() & seeds), scores[term])
        for term, edges in graph.items()
    ]
    assert_same_rows(lexicons.propagate_lexicon_scores(session, folder), expected)
