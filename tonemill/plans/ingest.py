"""Review ingestion and export: the XML dump, flat files and training splits."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.functions.numbers import DEFAULT_SEED
from tonemill.inputs import Inputs, Source
from tonemill.operators.relational import aggregate, project
from tonemill.operators.splits import add_polarity_labels, stratified_split
from tonemill.session import run_concurrently
from tonemill.sources import dump, review_files
from tonemill.storage import checkpoint, resolve_output_folder, write_table


def ingest_review_dump(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    line_joiner: str = "",
) -> DataFrame:
    """Flatten the nested XML dump into cleaned reviews.

    Writes the table of parsed ``records``, ``reviews`` (``user~rating~business~message`` files) and
    ``quarantine``, a table of malformed records and reviews with their rejection reasons.
    ``line_joiner`` is the separator used to join the lines of a message.
    """
    folder = resolve_output_folder(spark, output)
    parsed = write_table(
        dump.parse_records(Inputs(spark, source).texts("business_dump")),
        f"{folder}/records",
    )
    reviews = dump.accepted_reviews(parsed, line_joiner)
    run_concurrently(
        spark,
        lambda: review_files.write_reviews(reviews, f"{folder}/reviews"),
        lambda: write_table(dump.rejected_rows(parsed), f"{folder}/quarantine"),
    )
    return reviews


def export_business_directory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the name, category and cities of every valid dump record.

    Writes ``directory`` (``id~name~category~cities`` files).
    """
    parsed = dump.parse_records(
        Inputs(spark, source).texts("business_dump"), with_reviews=False
    )
    entries = checkpoint(dump.directory(parsed))
    review_files.write_directory(
        entries, f"{resolve_output_folder(spark, output)}/directory"
    )
    return entries


def validate_business_dump(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each dump record before loading: parse status, content counts and rejected review count."""
    parsed = dump.parse_records(Inputs(spark, source).texts("business_dump"))
    is_rejected = f"{dump.rejection_reason('r')} IS NOT NULL"
    audit_exprs = {
        "business_id": "business_id",
        "city_count": "size(cities)",
        "review_count": "size(reviews)",
        "rejected_count": f"size(filter(reviews, r -> {is_rejected}))",
        "unrated_count": f"size(filter(reviews, r -> {dump.is_unrated('r')} AND NOT ({is_rejected})))",
    }
    guarded_exprs = {
        name: f"IF(status = 'ok', {expr}, NULL)" for name, expr in audit_exprs.items()
    }
    audit = checkpoint(project(parsed, "record_id", "status", **guarded_exprs))

    # Join on record_id rather than business_id to avoid skew from businesses with many records.
    latest = aggregate(
        audit.filter("status = 'ok'"), ["business_id"], record_id="max(record_id)"
    )
    flagged = audit.join(
        project(latest, "record_id", is_last="true"), "record_id", "left"
    )
    return project(
        flagged,
        *audit.columns,
        is_latest="IF(status = 'ok', nvl(is_last, false), NULL)",
    )


def read_review_file(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the flat review file into typed rows, flagging lines that are malformed or have no text."""
    return review_files.parse_review_lines(Inputs(spark, source).table("review_lines"))


def export_review_file(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the review history as flat files, then read it back and return it.

    Writes ``reviews``. Messages are normalised to one line, and a missing rating becomes -1.
    """
    path = f"{resolve_output_folder(spark, output)}/reviews"
    cleaned = project(
        Inputs(spark, source).table("reviews"),
        "user_id",
        "business_id",
        rating=f"nvl(rating, {dump.UNRATED})",
        message=text.clean_message("message"),
    )
    review_files.write_reviews(cleaned, path)
    return review_files.read_reviews(spark, path).drop("status")


def export_rated_text_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the training and test sets as ``rating~message`` files, then read them back and return them.

    Writes ``sets``, with one folder per dataset.
    """
    path = f"{resolve_output_folder(spark, output)}/sets"
    texts = Inputs(spark, source).table("rated_texts")
    review_files.write_rated_texts(
        texts.filter("dataset IN ('train', 'test') AND message <> ''"), path
    )
    return review_files.read_rated_texts(spark, path)


def build_training_splits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the flat review file into training and validation sets, downsampling positives.

    Writes ``sets`` (``rating~message`` files, one folder per dataset) and ``quarantine``, a table of
    lines with an invalid rating. The result also includes unsampled positives, marked 'unused'.
    """
    folder = resolve_output_folder(spark, output)
    lines = project(
        Inputs(spark, source).table("review_lines"), "*", content="line_text"
    )
    parsed = review_files.parse_review_lines(lines)
    invalid = parsed.filter("status = 'bad_rating'").selectExpr(
        "file_pos", "status AS reason", "content"
    )
    splits = stratified_split(
        parsed.selectExpr("file_pos", "rating", "message"), ["file_pos"], seed
    )
    train_and_validation = splits.filter("dataset IN ('train', 'validation')")
    run_concurrently(
        spark,
        lambda: review_files.write_rated_texts(train_and_validation, f"{folder}/sets"),
        lambda: write_table(invalid, f"{folder}/quarantine"),
    )
    return splits.filter("dataset <> 'excluded'")


def label_polar_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-empty reviews that have a positive or negative rating, with their class labels."""
    reviews_with_text = Inputs(spark, source).table("reviews").filter("message <> ''")
    return add_polarity_labels(reviews_with_text).selectExpr(
        "review_id", "business_id", "rating", "label"
    )
