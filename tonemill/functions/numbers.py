"""Strict number parsing and deterministic random values."""

from tonemill.functions.text import is_full_match

DEFAULT_SEED = 42

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def parse_strict_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse ASCII digits with an optional sign, returning null on padding, overflow or other invalid input."""
    return f"IF({is_full_match(text, _INTEGER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"


def parse_finite_decimal(text: str) -> str:
    """Parse a finite decimal with optional padding and exponent, returning null for input like '0,5' or 'NaN'."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({is_full_match(text, _DECIMAL_PATTERN)} AND abs({value}) < double('inf'), {value}, NULL)"


def deterministic_uniform(*key_columns: str, seed: int) -> str:
    """Hash the seed and key columns to a uniform value in [0, 1).

    Unlike ``rand()``, this does not depend on row order or partitioning, so task retries and reruns
    produce the same values.
    """
    return f"(shiftrightunsigned(xxhash64(bigint({seed}), {', '.join(key_columns)}), 11) / pow(2, 53))"


def round_score(score: str) -> str:
    """Round to nine decimal places so that floating-point error cannot flip a sign or break a tie."""
    return f"round({score}, 9)"
