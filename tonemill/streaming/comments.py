"""Streaming jobs for the unrated comment feed, which can contain late and duplicate deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill.inputs import (
    Inputs,
    Source,
    assign_delivery_numbers,
    deduplicate_deliveries,
)
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.operators.vocabulary import MIN_TERM_COUNT, filter_eligible
from tonemill.session import meanwhile
from tonemill.sources.incremental import AppendTable, IncrementalTable, UpsertTable
from tonemill.storage import checkpoint, resolve_output_folder
from tonemill.streaming.feed import Pacing, consume_comment_stream, consume_text_stream

BURST_GAP_HOURS = 24
ALERT_MIN_COMPLAINTS = 3


def classify_comment_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Classify each incoming comment exactly once and append it to the ``predictions`` table."""
    folder = resolve_output_folder(spark, output)
    schema = "comment_id BIGINT, margin DOUBLE, prediction INT"
    predictions = AppendTable(spark, f"{folder}/predictions", schema)

    def select_predictions(scored: DataFrame) -> DataFrame:
        return scored.selectExpr("comment_id", "margin", "prediction")

    return _score_comments_into_table(
        predictions, select_predictions, Inputs(spark, source), folder, pacing
    )


def classify_text_line_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    lines: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Classify plain-text comments, one per line, and append them to the ``verdicts`` table.

    ``lines`` is the folder to monitor, by default ``comment_lines`` in the input folder.
    Lines have no key, so they are not deduplicated. A byte order mark at the start of a file is
    stripped.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    predictions = AppendTable(
        spark, f"{folder}/verdicts", "message STRING, margin DOUBLE, prediction INT"
    )
    scorer = inputs.model.scorer.pinned()

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        # Checkpoint because delivery numbers can differ between scans of the same files.
        numbered = checkpoint(assign_delivery_numbers(batch))
        scored = lookup_join(
            numbered, checkpoint(scorer.score(numbered)), ["delivery_no"]
        )
        predictions.apply(batch_id, scored.select("message", "margin", "prediction"))

    consume_text_stream(
        spark,
        lines or inputs.locations.in_folder("comment_lines"),
        folder,
        pacing,
        score_batch,
    )
    return predictions.read()


def stream_hourly_polarity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Count positive and negative comments by the hour they were posted. Maintains the ``hours`` table."""
    folder = resolve_output_folder(spark, output)
    schema = """posted_date DATE, posted_hour INT, comment_count BIGINT, positive_count BIGINT,
        negative_count BIGINT, mean_margin DOUBLE, margin_sum DOUBLE"""
    hourly_counts = UpsertTable(spark, f"{folder}/hours", schema, _merge_hourly_counts)

    def to_hourly_counts(scored: DataFrame) -> DataFrame:
        return project(
            scored.filter("posted_at IS NOT NULL"),
            posted_date="date(posted_at)",
            posted_hour="hour(posted_at)",
            comment_count="1L",
            positive_count="bigint(prediction)",
            margin_sum="margin",
        )

    return _score_comments_into_table(
        hourly_counts, to_hourly_counts, Inputs(spark, source), folder, pacing
    ).drop("margin_sum")


def stream_business_scoreboard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Track each business's comment polarity and latest prediction. Maintains the ``scoreboard`` table."""
    folder = resolve_output_folder(spark, output)
    schema = """business_id BIGINT, comment_count BIGINT, negative_count BIGINT, mean_margin DOUBLE,
        last_comment_id BIGINT, last_prediction INT, last_posted_at TIMESTAMP_NTZ, margin_sum DOUBLE"""
    scoreboard = UpsertTable(
        spark, f"{folder}/scoreboard", schema, _merge_business_stats
    )

    def to_business_stats(scored: DataFrame) -> DataFrame:
        return project(
            scored.filter("business_id IS NOT NULL"),
            "business_id",
            comment_count="1L",
            negative_count="1L - prediction",
            margin_sum="margin",
            last_posted_at="posted_at",
            last_comment_id="comment_id",
            last_prediction="prediction",
        )

    business_stats = _score_comments_into_table(
        scoreboard, to_business_stats, Inputs(spark, source), folder, pacing
    )
    return business_stats.drop("last_posted_at", "margin_sum")


def stream_complaint_bursts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Detect bursts of negative comments per business, and flag those that reach the alert threshold.

    A burst ends after a day without complaints. Maintains the ``bursts`` table, where a late-arriving
    complaint can still extend a burst or merge two.
    """
    folder = resolve_output_folder(spark, output)
    schema = """business_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ,
        complaint_count BIGINT, alert BOOLEAN"""
    bursts = UpsertTable(spark, f"{folder}/bursts", schema, merge_bursts)

    def to_complaint_spans(scored: DataFrame) -> DataFrame:
        valid_comments = scored.filter(
            "business_id IS NOT NULL AND posted_at IS NOT NULL"
        )
        return project(
            valid_comments.filter("stem_count > 0 AND prediction = 0"),
            "business_id",
            first_at="posted_at",
            last_at="posted_at",
            complaint_count="1L",
        )

    return _score_comments_into_table(
        bursts, to_complaint_spans, Inputs(spark, source), folder, pacing
    )


def stream_unknown_stems(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Collect recurring out-of-vocabulary stems as candidates for the model's next vocabulary.

    Maintains the ``candidates`` table, which also tracks stems still below the frequency threshold.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    schema = "term STRING, occurrences BIGINT, comment_count BIGINT, first_received_at TIMESTAMP_NTZ"
    candidates = UpsertTable(spark, f"{folder}/candidates", schema, _merge_term_counts)
    language = inputs.language
    known_terms = checkpoint(inputs.vocabulary.select("term"))

    def count_unknown_stems(
        deliveries: DataFrame, new_ids: DataFrame, batch_id: int
    ) -> None:
        analysed = language.analyse(
            deliveries.select("comment_id", "delivery_no", "received_at", "message")
        )
        stems = project(
            analysed, "comment_id", "delivery_no", "received_at", term="explode(stems)"
        )
        unknown_stems = filter_eligible(
            lookup_join(stems, known_terms, ["term"], "left_anti"), language.stop_words
        )
        term_counts = aggregate(
            unknown_stems,
            ["comment_id", "delivery_no", "term"],
            occurrences="count(*)",
            comment_count="1L",
            first_received_at="min(received_at)",
        )
        candidates.apply(
            batch_id,
            deduplicate_deliveries(term_counts, "term")
            .join(new_ids, "comment_id")
            .drop("comment_id"),
        )

    consume_comment_stream(inputs, folder, pacing, count_unknown_stems)
    return candidates.read().filter(f"occurrences >= {MIN_TERM_COUNT}")


def merge_bursts(spans: DataFrame) -> DataFrame:
    """Merge each business's complaint spans that overlap or are less than ``BURST_GAP_HOURS`` apart.

    Spans that start in the same gap-sized time bucket always belong to the same burst. They are
    pre-aggregated, so the window processes one row per business and day regardless of complaint volume.
    """
    bucket_expr = f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', first_at) DIV {BURST_GAP_HOURS}"
    aggregations = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "complaint_count": "sum(complaint_count)",
    }
    buckets = aggregate(
        spans, ["business_id", f"{bucket_expr} AS stretch_no"], **aggregations
    )

    window_spec = "PARTITION BY business_id ORDER BY stretch_no"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues_burst = f"first_at < {previous_end} + INTERVAL {BURST_GAP_HOURS} HOURS"
    flagged = project(buckets, "*", starts_burst=f"IF({continues_burst}, 0, 1)")
    numbered = project(flagged, "*", burst_no=f"sum(starts_burst) OVER ({window_spec})")
    alert = f"sum(complaint_count) >= {ALERT_MIN_COMPLAINTS}"
    return aggregate(
        numbered, ["business_id", "burst_no"], **aggregations, alert=alert
    ).drop("burst_no")


def _merge_hourly_counts(tallies: DataFrame) -> DataFrame:
    return aggregate(
        tallies,
        ["posted_date", "posted_hour"],
        comment_count="sum(comment_count)",
        positive_count="sum(positive_count)",
        negative_count="sum(comment_count) - sum(positive_count)",
        mean_margin="sum(margin_sum) / sum(comment_count)",
        margin_sum="sum(margin_sum)",
    )


def _merge_business_stats(standings: DataFrame) -> DataFrame:
    latest_comment = "max(struct(last_posted_at, last_comment_id, last_prediction))"
    return aggregate(
        standings,
        ["business_id"],
        comment_count="sum(comment_count)",
        negative_count="sum(negative_count)",
        mean_margin="sum(margin_sum) / sum(comment_count)",
        last_comment_id=f"{latest_comment}.last_comment_id",
        last_prediction=f"{latest_comment}.last_prediction",
        last_posted_at=f"{latest_comment}.last_posted_at",
        margin_sum="sum(margin_sum)",
    )


def _merge_term_counts(sightings: DataFrame) -> DataFrame:
    return aggregate(
        sightings,
        ["term"],
        occurrences="sum(occurrences)",
        comment_count="sum(comment_count)",
        first_received_at="min(first_received_at)",
    )


def _score_comments_into_table(
    table: IncrementalTable,
    transform: Callable[[DataFrame], DataFrame],
    inputs: Inputs,
    folder: str,
    pacing: Pacing,
) -> DataFrame:
    """Score new comments, apply ``transform`` and write the result to ``table``. The model is loaded once."""

    def score_batch(deliveries: DataFrame, new_ids: DataFrame, batch_id: int) -> None:
        scored = deduplicate_deliveries(
            get_scorer().score(deliveries.drop("received_at"))
        )
        table.apply(batch_id, transform(scored.join(new_ids, "comment_id")))

    model = inputs.model
    with meanwhile(inputs.spark, lambda: model.scorer.pinned()) as get_scorer:
        consume_comment_stream(inputs, folder, pacing, score_batch)
    return table.read()
