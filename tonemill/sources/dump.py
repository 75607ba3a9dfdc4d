"""Parse and validate the XML export of businesses with their cities and reviews."""

from pyspark.sql import DataFrame

from tonemill.functions import text
from tonemill.functions.numbers import parse_strict_integer
from tonemill.functions.sql import literal, struct
from tonemill.operators.relational import aggregate, project

UNRATED = -1

# CDATA sections and comments, whose contents are not parsed as markup.
CDATA_OR_COMMENT_PATTERN = r"(?s:<!\[CDATA\[.*?]]>|<!--.*?-->)"

# Fields are read as strings so that this module controls numeric parsing; fields and wrappers can repeat.
_FIELD_TYPE = "ARRAY<STRING>"
_REVIEW_FIELDS = ("user_id", "rating", "message")
_LISTING_SCHEMA = f"id {_FIELD_TYPE}, name {_FIELD_TYPE}, category {_FIELD_TYPE}, cities ARRAY<STRUCT<city {_FIELD_TYPE}>>"
_REVIEWS_SCHEMA = f"reviews ARRAY<STRUCT<review ARRAY<STRUCT<user_id {_FIELD_TYPE}, rating {_FIELD_TYPE}, message {_FIELD_TYPE}>>>>"

_PROLOG_PATTERN = r"\A\ufeff?(?:<\?xml\s[^>]*>)?\s*(?:<!DOCTYPE[^>\[]*>)?"
_LAST_TAG_PATTERN = r"(?s:/business\s*|business.*/|.*--|.*\?)>\s*"
_SEGMENT_PATTERN = rf"{CDATA_OR_COMMENT_PATTERN}|(?:[^<]++|<(?!!))++|<"
_AMPERSAND_PATTERN = r"&(?:amp|#0*38|#x0*26);"
_LESS_THAN_PATTERN = r"&(?:lt|#0*60|#x0*3[cC]);"
_TAG_PATTERN = r'<(?:="[^"<]*"|[^<>])*+>'


def parse_records(records: DataFrame, with_reviews: bool = True) -> DataFrame:
    """Parse each record once and assign a ``status``: 'ok', 'malformed' or 'bad_id'.

    A field's value is the concatenated text of all its elements, with nested tags removed. The
    ``cities`` and ``reviews`` arrays are flattened across wrapper elements in document order.
    ``record_xml`` is retained only for records that are not 'ok'.
    """
    business_schema = (
        f"{_LISTING_SCHEMA}, {_REVIEWS_SCHEMA}" if with_reviews else _LISTING_SCHEMA
    )
    schema = f"business ARRAY<STRUCT<{business_schema}>>, _VALUE ARRAY<STRING>, parse_error STRING"
    options = "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', 'parse_error')"

    # The parser stops at the end of the root element, so wrap the business to detect trailing content.
    # Inside a generator, it runs once per record regardless of downstream filters.
    element = _double_escape(
        f"regexp_replace(record_xml, {literal(_PROLOG_PATTERN)}, '')"
    )
    wrapped = f"concat('<record>', {element}, '</record>')"
    parsed = records.selectExpr(
        "*", f"inline(array(from_xml({wrapped}, '{schema}', {options})))"
    )

    outer_text = "concat_ws('', _VALUE)"
    last_tag = "substring_index(record_xml, '<', -1)"
    well_formed = f"""parse_error IS NULL AND size(business) = 1 AND {text.is_blank(outer_text)}
        AND {text.is_full_match(last_tag, _LAST_TAG_PATTERN)}"""
    validated = project(
        parsed,
        "record_id",
        "record_xml",
        business="get(business, 0)",
        business_id=parse_strict_integer(_extract_field_text("get(business, 0).id")),
        well_formed=well_formed,
    )
    array_cols = {
        "cities": f"transform({_flatten_wrappers('business.cities.city')}, city -> {_extract_field_text('array(city)')})"
    }
    if with_reviews:
        review = struct(
            **{name: _extract_field_text(f"review.{name}") for name in _REVIEW_FIELDS}
        )
        array_cols["reviews"] = (
            f"transform({_flatten_wrappers('business.reviews.review')}, review -> {review})"
        )
    return project(
        validated,
        "record_id",
        "business_id",
        status="IF(well_formed, IF(business_id IS NULL, 'bad_id', 'ok'), 'malformed')",
        record_xml="IF(well_formed AND business_id IS NOT NULL, NULL, record_xml)",
        name=text.strip(_extract_field_text("business.name")),
        category=text.strip(_extract_field_text("business.category")),
        **array_cols,
    )


def accepted_reviews(parsed: DataFrame, joiner: str = "") -> DataFrame:
    """Return one cleaned, typed row per valid review, keyed by ``record_id`` and ``review_pos``."""
    return project(
        _explode_reviews(parsed).filter(f"{rejection_reason('review')} IS NULL"),
        "record_id",
        "review_pos",
        user_id=parse_strict_integer("review.user_id"),
        rating=_parse_rating("review"),
        business_id="business_id",
        message=text.clean_message("review.message", joiner),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return every rejected record and review, with the rejection ``reason`` and its ``content``."""
    records = project(
        parsed.filter("status <> 'ok'"),
        "record_id",
        review_pos="int(NULL)",
        reason="status",
        content="record_xml",
    )
    reviews = project(
        _explode_reviews(parsed),
        "record_id",
        "review_pos",
        reason=rejection_reason("review"),
        content="to_json(review)",
    )
    return records.union(reviews.filter("reason IS NOT NULL"))


def directory(parsed: DataFrame, /, **extra_cols: str) -> DataFrame:
    """Return one business directory entry per valid record, with its cities joined by spaces."""
    base_cols = ("record_id", "business_id", "name", "category")
    return project(
        parsed.filter("status = 'ok'"),
        *base_cols,
        cities="array_join(cities, ' ')",
        **extra_cols,
    )


def latest_listings(records: DataFrame) -> DataFrame:
    """Return ``name``, ``category`` and the ``cities`` array from each business's latest valid record."""
    valid_records = parse_records(records, with_reviews=False).filter("status = 'ok'")
    latest_exprs = {
        name: f"max_by({name}, record_id)" for name in ("name", "category", "cities")
    }
    return aggregate(valid_records, ["business_id"], **latest_exprs)


def is_unrated(review: str) -> str:
    """Return a SQL predicate that checks whether a raw review's rating is empty or missing."""
    return f"({review}.rating = '')"


def rejection_reason(review: str) -> str:
    """Return a SQL expression for a raw review's rejection reason, which is null for a valid review."""
    return f"""CASE
        WHEN {_parse_rating(review)} IS NULL THEN 'bad_rating'
        WHEN {parse_strict_integer(f"{review}.user_id")} IS NULL THEN 'bad_user_id' END"""


def _parse_rating(review: str) -> str:
    return f"IF({is_unrated(review)}, {UNRATED}, {parse_strict_integer(f'{review}.rating', 'INT')})"


def _explode_reviews(parsed: DataFrame) -> DataFrame:
    valid_records = parsed.filter("status = 'ok'")
    return valid_records.selectExpr(
        "record_id", "business_id", "posexplode(reviews) AS (review_pos, review)"
    )


def _double_escape(xml: str) -> str:
    """Return a SQL expression that double-escapes ``<`` and ``&`` in XML text so they stay escaped after parsing.

    The parser leaves nested tags in a field's text, where they would be indistinguishable from decoded entities.
    """
    cdata_content = "substring(part, 10, length(part) - 12)"
    escaped_cdata = f"concat('<![CDATA[', replace(replace({cdata_content}, '&', '&amp;'), '<', '&lt;'), ']]>')"
    escaped_ampersands = (
        f"regexp_replace(part, {literal(_AMPERSAND_PATTERN)}, '&amp;amp;')"
    )
    escaped_text = f"regexp_replace({escaped_ampersands}, {literal(_LESS_THAN_PATTERN)}, '&amp;lt;')"
    parts = f"regexp_extract_all({xml}, {literal(_SEGMENT_PATTERN)}, 0)"
    return f"array_join(transform({parts}, part -> IF(startswith(part, '<![CDATA['), {escaped_cdata}, {escaped_text})), '')"


def _extract_field_text(elements: str) -> str:
    """Return a SQL expression for the plain text of a field's parsed elements ('' if there is none)."""
    untagged = f"regexp_replace(concat_ws('', {elements}), {literal(_TAG_PATTERN)}, '')"
    return f"replace(replace({untagged}, '&lt;', '<'), '&amp;', '&')"


def _flatten_wrappers(nested_arrays: str) -> str:
    return f"coalesce(flatten(array_compact({nested_arrays})), array())"
