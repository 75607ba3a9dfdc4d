import random

import pytest

from tests.llm import support
from tests.llm.support import (
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tonemill.llm import linking
from tonemill.llm.components import connected_components
from tonemill.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from tonemill.llm.linking import SimilarityConfig

LONG_TEXT = random_text("long", 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n\t"),
    (4, " \n\t"),
    (5, "One two"),
    (6, "one\n\x0bTWO "),
    (7, "two one"),
    (8, "É a"),
    (9, "é a"),
    (10, "one\xa0two"),
    (11, LONG_TEXT),
    (12, replace_words(LONG_TEXT, 7, 199_990)),
    (None, "no id here"),
    (13, "no id here"),
    (None, "nor here"),
    (14, "repeated row"),
    (14, "repeated row"),
    (14, "same id but another text"),
    (15, "same id but another text"),
]


def make_near_duplicate_texts() -> list[str]:
    """Generate texts on both sides of the similarity threshold, including transitive chains and shared boilerplate."""
    rng = random.Random(1)
    chain = random_text("chain", 400).split()
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        random_text("exact", 14),
        random_text("exact", 12),
        random_text("below", 105),
        random_text("below", 84),
    ]
    for group_id in range(12):
        base_text = random_text(group_id, rng.randint(20, 120))
        positions = range(base_text.count(" ") + 1)
        for _ in range(14):
            texts.append(
                replace_words(
                    base_text,
                    *rng.sample(positions, rng.randint(1, 3)),
                    seed=rng.randint(0, 1),
                )
            )
    texts += [
        f"{random_text('boilerplate', 60)} {random_text(('own', n), rng.randint(1, 14))}"
        for n in range(30)
    ]
    rng.shuffle(texts)
    return texts


def expected_classes(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [support.shingles(text, width) for _, text in rows]
    labels = support.component_labels(
        shingle_sets, lambda left, right: support.are_similar(left, right, percent)
    )
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [
        (doc_id, len(shingles), min_id_by_label.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_clusters_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + list(enumerate(make_near_duplicate_texts(), 100))
    expected = expected_classes(rows)
    assert 60 < len({row[2] for row in expected}) < len(rows) - 60
    assert_same_rows(
        near_duplicate_classes(with_conflicting_columns(table(spark, rows))), expected
    )


def test_clusters_match_brute_force_with_custom_config_and_shuffle_joins(
    spark_beyond_limits,
):
    rng = random.Random(2)
    rows = [
        (-n, " ".join(rng.choices("abcde", k=rng.randint(1, 12)))) for n in range(250)
    ]
    result_df = near_duplicate_classes(
        table(spark_beyond_limits, rows), SimilarityConfig(shingle_words=2, percent=60)
    )
    assert_same_rows(result_df, expected_classes(rows, 2, 60))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    dropped_ids = {6, 12, 15}
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in dropped_ids and row != (None, "no id here")
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df, [(*row, *support.CONFLICTING_COLUMNS) for row in expected]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    verify, pair_counts = linking._verified, []
    monkeypatch.setattr(
        linking,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    base_text = random_text("large", 200)
    rows = [
        (n, replace_words(base_text, n % 200, seed=n) if n % 2 else base_text)
        for n in range(3000)
    ]
    assert {
        row.component_id for row in near_duplicate_classes(table(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1500), 2000)
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "node BIGINT, other BIGINT")), expected
    )


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
