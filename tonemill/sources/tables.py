"""Input table schemas. The first column of each table is its key."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_pos BIGINT, line_text STRING"

SCHEMAS = {
    "reviews": (
        "review_id BIGINT, user_id BIGINT, rating INT, business_id BIGINT, message STRING, "
        "posted_at TIMESTAMP_NTZ"
    ),
    "business_dump": "record_id BIGINT, record_xml STRING",
    "review_lines": _LINES_SCHEMA,
    "rated_texts": "example_id BIGINT, dataset STRING, rating INT, message STRING",
    "comment_feed": (
        "comment_id BIGINT, business_id BIGINT, message STRING, "
        "posted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "source_lexicon_lines": _LINES_SCHEMA,
    "translation_lines": _LINES_SCHEMA,
    "stop_words": "word STRING",
    "stem_rule_lines": "line_no BIGINT, line_text STRING",
    "lexicon_lines": "line_no BIGINT, lexicon STRING, line_text STRING",
    "saved_vocabulary": "term STRING, term_index BIGINT, term_count BIGINT",
    "saved_weights": "feature_index BIGINT, weight DOUBLE",
}


def column_names(table: str) -> list[str]:
    """Return the table's column names in schema order, key first."""
    return [column.split()[0] for column in SCHEMAS[table].split(",")]


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or folder with the table's declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)
