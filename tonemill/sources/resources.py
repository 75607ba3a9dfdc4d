"""Parsers, readers and writers for stem rule and lexicon files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tonemill.functions.numbers import parse_finite_decimal
from tonemill.functions.sql import pushdown_barrier
from tonemill.functions.text import is_full_match
from tonemill.operators.relational import aggregate, columns_except, project
from tonemill.sources.delimited import read_delimited, write_delimited

# Regex character class of the letters allowed in rules: lower-case Cyrillic by default.
ALPHABET = "а-я"

# Rules observed only once are considered unreliable.
MIN_RULE_COUNT = 2


def parse_stem_rules(
    lines: DataFrame, alphabet: str = ALPHABET, min_count: int = MIN_RULE_COUNT
) -> DataFrame:
    """Parse ``suffix ==> replacement count`` lines, keeping the last rule for each suffix.

    Malformed lines and rules below ``min_count`` are dropped first, so they never override an earlier rule.
    """
    is_well_formed = is_full_match(
        "line_text", rf"[{alphabet}]+\s==>\s[{alphabet}]+\s[0-9]+"
    )
    rules = project(
        lines.filter(is_well_formed), "line_no", field=r"split(line_text, '\\s')"
    )
    return aggregate(
        rules.filter(f"try_cast(get(field, 3) AS DOUBLE) >= {min_count}"),
        ["field[0] AS suffix"],
        replacement="max_by(field[2], line_no)",
        rule_count="max_by(try_cast(field[3] AS BIGINT), line_no)",
        line_no="max(line_no)",
    )


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Add ``term`` and ``score`` parsed from unquoted tab-separated lines; invalid lines get a null score."""
    passthrough_columns = columns_except(lines)
    fields = project(lines, "*", field=pushdown_barrier(r"split(line_text, '\t', 3)"))
    return project(
        fields,
        *passthrough_columns,
        term="field[0]",
        score=pushdown_barrier(parse_finite_decimal("get(field, 1)")),
    )


def latest_valid_scores(parsed_lines: DataFrame) -> DataFrame:
    """Return the last valid ``score`` and the valid ``line_count`` for each ``lexicon`` and ``term``."""
    return aggregate(
        parsed_lines.filter("score IS NOT NULL"),
        ["lexicon", "term"],
        score="max_by(score, line_no)",
        line_count="count(*)",
    )


def write_lexicon(lexicon: DataFrame, path: str) -> None:
    """Write all columns as TSV, sorted by descending score across part files in file name order."""
    write_delimited(lexicon.orderBy(desc("score"), "term"), path, "\t")


def read_counted_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a four-column lexicon written by ``write_lexicon``."""
    schema = "term STRING, score DOUBLE, n_pos BIGINT, n_neg BIGINT"
    return read_delimited(spark, path, schema, "\t")
