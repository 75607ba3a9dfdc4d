"""Tests for row-level functions. The control characters and malformed numbers are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, RegexTokenizer

from tests import brute_force
from tonemill.functions import numbers, polarity, text
from tonemill.functions.sql import literal, literals
from tonemill.sources.tables import read_table


def apply(spark, expression: str, values: list) -> list:
    df = spark.sql(
        f"SELECT {expression} FROM explode(array({literals(values)})) AS given(x)"
    )
    return [row[0] for row in df.collect()]


def assert_maps(spark, expression: str, expected: dict) -> None:
    assert dict(zip(expected, apply(spark, expression, list(expected)))) == expected


def test_sql_literals_round_trip(spark):
    strings = [
        "it's",
        "\\",
        "\\'",
        "${spark.app.name}",
        "\\u0024",
        "a\nb\0",
        "{x}",
        "😀",
        "",
        None,
    ]
    assert apply(spark, "x", strings) == strings
    floats = [0.1, -1e-300, 2**-14, float("inf")]
    assert apply(spark, "x", floats) == floats
    assert literal(7) == "7"


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" \t\n\r\0\x1faб  ", max_size=12), min_size=40, max_size=40))
def test_clean_message_matches_brute_force_and_is_idempotent(spark, messages):
    clean_expr = text.clean_message("x")
    cleaned = apply(
        spark, f"array({clean_expr}, {text.clean_message(clean_expr)})", messages
    )
    assert cleaned == [[brute_force.clean(message)] * 2 for message in messages]


def test_clean_message_joins_lines_with_separator(spark):
    assert_maps(
        spark,
        text.clean_message("x", " "),
        {"\n good \r\n\n food\n": "good food", None: ""},
    )


def test_long_whitespace_runs_take_linear_time(spark):
    padded = "concat('a', repeat(' ', 2000000), x)"
    lengths = (
        f"array(length({text.clean_message(padded)}), length({text.strip(padded)}))"
    )
    assert apply(spark, lengths, ["b"]) == [[2000002, 2000002]]


def test_tokens_are_runs_of_letters_and_decimal_digits(spark):
    expected = {
        "Храната е 10/10": ["храната", "е", "10", "10"],
        "!a_b it's": ["a", "b", "it", "s"],
        "ви\u0301но m² ５０": ["ви", "но", "m", "５０"],
        ":)": [],
        None: [],
    }
    assert_maps(spark, text.tokens("x"), expected)


def test_lowercasing_ignores_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert_maps(spark, text.tokens("x"), {"WIFI Ж": ["wifi", "ж"]})
    finally:
        locale_class.setDefault(original_locale)


@pytest.mark.parametrize("size", [2, 3])
def test_tokens_and_ngrams_match_mllib(spark, generated, size):
    reviews_df = read_table(
        spark, "reviews", f"{generated}/sf0.001/reviews.parquet"
    ).dropna(subset="message")
    tokenizer = RegexTokenizer(
        inputCol="message", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+"
    )
    ngrams_df = NGram(n=size, inputCol="words", outputCol="grams").transform(
        tokenizer.transform(reviews_df)
    )
    match_expr = (
        f"words = {text.tokens('message')} AND grams = {text.ngrams('words', size)}"
    )
    assert ngrams_df.selectExpr(f"every({match_expr})").first()[0]


def test_emoticons_ignore_word_boundaries_and_prefer_longest_match(spark):
    expected = {
        "ok :) :-( :D": [":)", ":-(", ":D"],
        ":)))": [":)"],
        ":=)": ["=)"],
        "note:Price": [":P"],
        ":O) :O": [":O)", ":O"],
        None: [],
    }
    assert_maps(spark, text.emoticons("x"), expected)


def test_parse_strict_integer_requires_unpadded_ascii_in_range(spark):
    valid = {"5": 5, "+5": 5, "-007": -7, "2147483647": 2147483647}
    invalid = ["", " 5", "5\n", "5.0", "５", "2147483648", "-", None]
    assert_maps(
        spark, numbers.parse_strict_integer("x", "INT"), valid | dict.fromkeys(invalid)
    )


def test_parse_finite_decimal_allows_padding_and_rejects_non_finite_values(spark):
    valid = {" 1 ": 1.0, "-.5": -0.5, "+2.": 2.0, "25E-1": 2.5}
    invalid = ["", ".", "0,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", None]
    assert_maps(
        spark, numbers.parse_finite_decimal("x"), valid | dict.fromkeys(invalid)
    )


def test_prediction_is_positive_only_above_threshold(spark):
    assert_maps(spark, polarity.prediction("x"), {0.25: 0, 0.5: 0, 0.5000001: 1})


def test_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    first, second = (numbers.deterministic_uniform("id", seed=seed) for seed in (1, 2))
    summary_df = spark.range(100_000).selectExpr(
        f"min({first})", f"max({first})", f"avg({first})", f"corr({first}, {second})"
    )
    minimum, maximum, mean, correlation = summary_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.01)
