"""Text cleaning, tokenization and n-gram expressions."""

from tonemill.functions.sql import literal

# A token is a run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# An emoticon consists of eyes, an optional nose and a mouth.
EMOTICON_PATTERN = r"[:=;][oO\-]?[DdOpP()\[\]/\\]"

# The lookbehinds anchor each match to the start of a whitespace run, so matching takes linear time.
_TRIM_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
_PADDED_LINE_BREAK_PATTERN = r"(?<! ) *+\n[ \n]*+"
_CONTROL_CHAR_PATTERN = r"[\x00-\x1f]"
_CONTROL_EXCEPT_LF_PATTERN = r"[\x00-\x09\x0b-\x1f]+"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the regular expression matches the entire text."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only spaces and control characters."""
    return is_full_match(text, r"[\x00-\x20]*+")


def strip(text: str) -> str:
    """Strip leading and trailing spaces and control characters. Null becomes ''."""
    return _remove_pattern(f"coalesce({text}, '')", _TRIM_PATTERN)


def clean_message(text: str, joiner: str = "") -> str:
    """Remove control characters, trim each line and join the lines into one.

    Lines are joined without a separator by default, which merges words across line breaks; pass
    ``" "`` as ``joiner`` to keep them separate. Null becomes ''.
    """
    printable = _remove_pattern(f"coalesce({text}, '')", _CONTROL_EXCEPT_LF_PATTERN)
    replacement = joiner.replace("\\", "\\\\").replace("$", "\\$")
    trimmed = rf"btrim({printable}, ' \n')"
    joined = f"regexp_replace({trimmed}, {literal(_PADDED_LINE_BREAK_PATTERN)}, {literal(replacement)})"
    return f"IF({text} RLIKE {literal(_CONTROL_CHAR_PATTERN)}, {joined}, trim(coalesce({text}, '')))"


def lower_case(text: str) -> str:
    """Lowercase the text using Unicode rules, since plain ``lower`` depends on each JVM's locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def tokens(text: str) -> str:
    """Extract lowercase tokens in order. Null becomes an empty array."""
    return f"regexp_extract_all(coalesce({lower_case(text)}, ''), {literal(TOKEN_PATTERN)}, 0)"


def emoticons(text: str) -> str:
    """Extract all emoticon pattern matches from the raw text in order. Null becomes an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(EMOTICON_PATTERN)}, 0)"


def ngrams(words: str, size: int = 2) -> str:
    """Build space-separated n-grams of length ``size`` from an array column."""
    first_words = f"slice({words}, 1, greatest(size({words}) - {size - 1}, 0))"
    next_words = "".join(
        f", ' ', {words}[place + {offset}]" for offset in range(1, size)
    )
    return f"transform({first_words}, (head, place) -> concat(head{next_words}))"


def terms(stems: str) -> str:
    """Return the stems in an array column followed by their bigrams."""
    return f"concat({stems}, {ngrams(stems)})"


def distinct_terms(stems: str) -> str:
    """Return the distinct stems and bigrams."""
    return f"array_distinct({terms(stems)})"


def term_slots(stems: str, num_buckets: int) -> str:
    """Hash the stems and bigrams into buckets and return the distinct zero-based bucket indices."""
    return f"array_distinct(transform({terms(stems)}, term -> pmod(xxhash64(term), {num_buckets})))"


def flag_first_occurrences(sorted_items: str) -> str:
    """Pair each element of a sorted array column with a flag marking its first occurrence.

    After exploding the pairs, a single aggregation can compute both term and document frequency.
    """
    is_first = f"item IS DISTINCT FROM get({sorted_items}, place - 1)"
    return f"transform({sorted_items}, (item, place) -> struct(item, {is_first} AS is_first))"


def gram_size(term: str) -> str:
    """Return 1 for a unigram and 2 for a bigram."""
    return f"(1 + int(contains({term}, ' ')))"


def _remove_pattern(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, '')"
