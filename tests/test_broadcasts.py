"""Test that tables that grow with the corpus are not collected to the driver. All texts and weights are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from tonemill.operators import model, relational, term_table
from tonemill.operators.evaluation import paired_comparison
from tonemill.operators.features import encode, compute_margins
from tonemill.operators.relational import aggregate, project
from tonemill.operators.scoring import weights_by_term
from tonemill.operators.term_table import TermTable
from tonemill.storage import checkpoint


def collect_broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the sorted row counts of the broadcast exchanges in its plan."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "BroadcastExchange":
            counts.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return sorted(counts)


@pytest.fixture
def model_broadcasts(monkeypatch) -> list[list[int]]:
    """Record broadcast row counts for each model's term-weight join, with the small-table threshold set to zero."""
    broadcast_counts = []

    def spy_weights_by_term(*args) -> DataFrame:
        broadcast_counts.append(
            collect_broadcast_row_counts(term_weights_df := weights_by_term(*args))
        )
        return term_weights_df

    monkeypatch.setattr(relational, "MEBIBYTE", 0)
    monkeypatch.setattr(model, "weights_by_term", spy_weights_by_term)
    return broadcast_counts


def make_vectors(spark: SparkSession, feature_indexes: list[list[int]]) -> DataFrame:
    rows = [
        (example_id, [(index, 3.0) for index in indexes])
        for example_id, indexes in enumerate(feature_indexes)
    ]
    schema = "example_id INT, features ARRAY<STRUCT<feature_index: BIGINT, feature_value: DOUBLE>>"
    return checkpoint(spark.createDataFrame(rows, schema))


def test_wide_model_computes_exact_margins_without_full_broadcast(spark):
    num_features = 200_000
    feature_indexes = [
        [],
        [3],
        [num_features - 1],
        [num_features + 5],
        *[list(range(0, num_features, 997))] * 20,
    ]
    weights_df = checkpoint(
        project(spark.range(num_features), feature_index="id", weight="1 / (id + 7)")
    )
    margins_df = compute_margins(make_vectors(spark, feature_indexes), weights_df)

    assert max(collect_broadcast_row_counts(margins_df)) == 65_536
    expected = [0.0] * len(feature_indexes)
    for example_id, indexes in enumerate(feature_indexes):
        for index in indexes:
            expected[example_id] += 3 * (1 / (index + 7)) if index < num_features else 0
    assert sorted(margins_df.collect()) == list(enumerate(expected))


def test_common_terms_of_large_vocabularies_are_broadcast_once_per_plan(spark):
    session = spark.newSession()
    session.conf.set("spark.tonemill.broadcastBytes", "40000")
    terms_df = project(
        session.range(1000),
        term="concat('t', id)",
        term_count="1000 - id",
        term_index="id",
    )
    texts_df = project(
        session.range(50),
        "id",
        stems="array(concat('t', id), concat('t', 999 - id), 'unknown')",
    )
    vocabulary_df, analysed_df = (
        project(df, "*", share="explode(array(25, 50))") for df in (terms_df, texts_df)
    )
    analysed_df = checkpoint(project(analysed_df, "*", emoticons="array(':)')"))
    lexicons_df = checkpoint(
        project(session.range(1), lexicon="'corpus'", term="'unused'", score="1D")
    )
    encoded_df = encode(
        analysed_df, lexicons_df, checkpoint(vocabulary_df), groups=["share"]
    )

    assert (
        len(
            [count for count in collect_broadcast_row_counts(encoded_df) if count > 100]
        )
        == 1
    )
    actual = sorted(
        (row.id, row.share, [entry.feature_index for entry in row.features])
        for row in encoded_df.collect()
    )
    assert actual == [
        (n, share, [18 + n, 18 + 999 - n]) for n in range(50) for share in (25, 50)
    ]


def test_large_vocabulary_joins_weights_without_broadcast(spark):
    ids_df = spark.range(40_000)
    vocabulary_df = checkpoint(
        project(ids_df, term="concat('t', id)", term_count="3L", term_index="id")
    )
    joined_df = weights_by_term(
        vocabulary_df,
        checkpoint(project(ids_df, feature_index="id + 18", weight="id / 2")),
    )

    assert collect_broadcast_row_counts(joined_df) == []
    assert sorted(joined_df.collect()) == sorted(
        (f"t{n}", 3, n / 2) for n in range(40_000)
    )


def test_paired_comparison_joins_predictions_without_broadcast(spark):
    baseline_df, candidate_df = (
        checkpoint(
            project(
                spark.range(600),
                example_id="id",
                label="1",
                prediction=f"int(id % {modulus} > 0)",
            )
        )
        for modulus in (2, 3)
    )
    comparison_df = paired_comparison(baseline_df, candidate_df).select(
        "example_count", "fixed_count", "broken_count"
    )

    assert collect_broadcast_row_counts(comparison_df) == []
    assert comparison_df.collect() == [(600, 200, 100)]


def test_grouped_models_broadcast_no_more_weights_than_single_model(spark):
    weights_df = project(
        spark.range(160_000),
        category="int(id % 8)",
        feature_index="id DIV 8",
        weight="double(id)",
    )
    encoded_df = project(
        make_vectors(spark, [[1, 19_999]] * 9), "*", category="example_id"
    )
    margins_df = compute_margins(encoded_df, checkpoint(weights_df), ["category"])

    assert max(collect_broadcast_row_counts(margins_df)) == 65_536
    assert sorted(margins_df.collect()) == [
        *((n, n, 3.0 * (160_000 + 2 * n)) for n in range(8)),
        (8, 8, 0.0),
    ]


def make_split_term_table(
    spark: SparkSession, size: int, adaptive: bool = True
) -> TermTable:
    """Build terms t0, t1, ... in descending frequency, weighted by index. About 1,000 fit the broadcast limit."""
    session = spark.newSession()
    session.conf.set("spark.tonemill.broadcastBytes", "28000")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    terms_df = checkpoint(
        project(
            session.range(size),
            term="concat('t', id)",
            term_count=f"{size} - id",
            weight="id",
        )
    )
    return TermTable.of(terms_df, terms_df)


def lookup_rare_term_weights(table: TermTable) -> DataFrame:
    """Sum rare-term weights for 200 texts, each containing t1100, a common term and an out-of-vocabulary term."""
    texts_df = table.common.sparkSession.range(200)
    terms_df = project(
        texts_df, "id", term="explode(array('t0', 't1100', concat('unknown', id)))"
    )
    return table.with_rare(texts_df, terms_df, weight="sum(weight)")


def test_rare_term_skew_detection_needs_no_extra_broadcast(spark, monkeypatch):
    table = make_split_term_table(spark, 3000)
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(table.common), "collect", lambda df: collected_dfs.append(df) or []
        )
        weights_df = lookup_rare_term_weights(table)

    counts = [
        count
        for df in (*collected_dfs, weights_df)
        for count in collect_broadcast_row_counts(df)
    ]
    assert counts.count(table.common.count()) == 1


@pytest.mark.parametrize("adaptive", [True, False])
def test_skewed_rare_term_is_distributed_across_partitions(
    spark, monkeypatch, adaptive
):
    def aggregate_with_partition_id(df: DataFrame, *keys, **columns) -> DataFrame:
        return aggregate(
            project(df, "*", task="spark_partition_id()"),
            *keys,
            **columns,
            task="max(task)",
        )

    table = make_split_term_table(spark, 3000, adaptive)
    monkeypatch.setattr(term_table, "aggregate", aggregate_with_partition_id)
    rows = lookup_rare_term_weights(table).collect()

    assert sorted((row.id, row.weight) for row in rows) == [
        (n, 1100) for n in range(200)
    ]
    assert max(Counter(row.task for row in rows).values()) < 100


def test_rare_terms_and_per_text_sums_are_not_broadcast(spark):
    table = make_split_term_table(spark, 1200)
    weights_df = lookup_rare_term_weights(table)

    assert relational.fits_broadcast(table.rare)
    assert [
        count for count in collect_broadcast_row_counts(weights_df) if count > 1
    ] == [table.common.count()]
    assert sorted(weights_df.collect()) == [(n, 1100) for n in range(200)]
