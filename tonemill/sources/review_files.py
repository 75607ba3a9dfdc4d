"""Readers and writers for ``~``-delimited files: reviews, rated training texts and the business directory."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.numbers import parse_strict_integer
from tonemill.functions.sql import pushdown_barrier, literal
from tonemill.functions.text import is_full_match
from tonemill.operators.relational import columns_except, project
from tonemill.sources.delimited import read_delimited, write_delimited

SEPARATOR = "~"
REVIEW_FIELDS = ("user_id", "rating", "business_id", "message")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the four review fields and a ``status``, without dropping any lines.

    The status is 'no_text', 'bad_rating' or 'ok'. Legacy writers did not always quote, so a message
    that is not a single properly quoted field is read verbatim, up to the next separator.
    """
    passthrough_columns = columns_except(lines, "line_text")
    fields = project(
        lines,
        *passthrough_columns,
        field=pushdown_barrier(f"split(line_text, '{SEPARATOR}', 4)"),
    )
    raw_message = "nvl(get(field, 3), '')"
    fallback_message = f"substring_index({raw_message}, '{SEPARATOR}', 1)"
    parsed = project(
        fields,
        *passthrough_columns,
        user_id=parse_strict_integer("get(field, 0)"),
        rating=parse_strict_integer("get(field, 1)", "INT"),
        business_id=parse_strict_integer("get(field, 2)"),
        message=pushdown_barrier(
            _unquote_message(raw_message, otherwise=fallback_message)
        ),
    )
    status = "CASE WHEN message = '' THEN 'no_text' WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END"
    return project(parsed, "*", status=status)


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Write cleaned reviews as ``user~rating~business~message`` lines."""
    write_delimited(reviews.selectExpr(*REVIEW_FIELDS), path, SEPARATOR)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read review files into typed rows, each with its parse ``status``."""
    return parse_review_lines(spark.read.schema("line_text STRING").text(path))


def write_rated_texts(texts: DataFrame, path: str) -> None:
    """Write ``rating~message`` files, partitioned by ``dataset``."""
    write_delimited(
        texts.selectExpr("dataset", "rating", "message"), path, SEPARATOR, ["dataset"]
    )


def read_rated_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``rating~message`` files partitioned by ``dataset``."""
    schema = "rating INT, message STRING, dataset STRING"
    texts = read_delimited(spark, path, schema, SEPARATOR)
    return texts.selectExpr("dataset", "rating", "message")


def read_rated_file(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read ``rating~message`` lines from a file or folder of part files, and tag them with ``dataset``.

    Large files are split across tasks. A message that is not a single properly quoted field is read
    verbatim. Blank lines are skipped, and a non-integer rating raises an error.
    """
    lines = spark.read.schema("line_text STRING").text(path).filter("line_text <> ''")
    fields = project(
        lines, field=pushdown_barrier(f"split(line_text, '{SEPARATOR}', 2)")
    )
    raw_message = "nvl(get(field, 1), '')"
    return project(
        fields,
        dataset=literal(dataset),
        rating="int(field[0])",
        message=_unquote_message(raw_message, otherwise=raw_message),
    )


def write_directory(entries: DataFrame, path: str) -> None:
    """Write ``id~name~category~cities`` files."""
    write_delimited(
        entries.selectExpr("business_id", "name", "category", "cities"), path, SEPARATOR
    )


def _unquote_message(field: str, otherwise: str) -> str:
    """Build a SQL expression that unquotes a properly quoted field, falling back to ``otherwise``."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"IF({is_full_match(field, _QUOTED_FIELD_PATTERN)}, {unquoted}, {otherwise})"
