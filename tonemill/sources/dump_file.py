"""Split an XML export of any size into one record per business."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.sql import literal
from tonemill.operators.ranking import add_row_numbers
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.sources.dump import CDATA_OR_COMMENT_PATTERN
from tonemill.sources.lines import read_lines
from tonemill.storage import checkpoint

_OPENING_TAG_PREFIX = "<business"
_TAG_REMAINDER_PATTERN = r"\A(?:\s[^<>]*)?/?>"
_CLOSING_TAG_PATTERN = r"</business\s*>"
_RECORD_PATTERN = rf"\A(?:<business[^<>]*/>|(?:{CDATA_OR_COMMENT_PATTERN}|[^<]++|(?!{_CLOSING_TAG_PATTERN})<)*+(?:{_CLOSING_TAG_PATTERN})?)"
_SECTION_DELIMITER_PATTERN = r"<!\[CDATA\[|]]>|<!--|-->"


def read_dump_file(spark: SparkSession, path: str) -> DataFrame:
    """Return ``record_id`` and ``record_xml`` for each business in the file.

    Splitting on the opening tag lets tasks read one file in parallel, which an XML reader cannot do.
    A record ends at its closing tag or else at the next business, so a corrupt one becomes a malformed
    record without affecting adjacent records. Tags inside CDATA sections and comments are ignored.
    """
    fragments = read_lines(spark, path, separator=_OPENING_TAG_PREFIX)
    flagged = lookup_join(fragments, _find_false_splits(fragments), ["file_pos"])
    sorted_texts = "sort_array(collect_list(struct(file_pos, line_text))).line_text"
    merged_runs = aggregate(
        flagged.filter("run_no IS NOT NULL"),
        ["run_no"],
        file_pos="min(file_pos)",
        texts=sorted_texts,
    )
    reassembled = project(
        flagged.filter("run_no IS NULL"), "file_pos", "line_text"
    ).union(
        project(
            merged_runs,
            "file_pos",
            line_text=f"array_join(texts, '{_OPENING_TAG_PREFIX}')",
        )
    )
    with_opening_tag = project(
        reassembled.filter(f"line_text RLIKE {literal(_TAG_REMAINDER_PATTERN)}"),
        "file_pos",
        xml=f"'{_OPENING_TAG_PREFIX}' || line_text",
    )
    extracted = project(
        with_opening_tag,
        "*",
        record=f"regexp_extract(xml, {literal(_RECORD_PATTERN)}, 0)",
    )

    # Text after a record is the file's enclosing markup, unless it closes a business with no opening tag.
    parts = extracted.selectExpr(
        "file_pos",
        "posexplode(array(record, substring(xml, length(record) + 1))) AS (part, xml)",
    )
    records = parts.filter(
        f"part = 0 OR xml RLIKE {literal(_CLOSING_TAG_PATTERN)} AND NOT contains(xml, '<!--')"
    )
    return project(records, record_id="2 * file_pos + part", record_xml="xml")


def _find_false_splits(fragments: DataFrame) -> DataFrame:
    """Return ``file_pos`` and a shared ``run_no`` for fragments to merge. Sorts only positions, not text.

    A split is false if it falls within a longer element name, or between a fragment that opens a CDATA
    section or comment and the next fragment with an unmatched delimiter, if that delimiter closes it.
    """
    outside_sections = (
        f"regexp_replace(line_text, {literal(CDATA_OR_COMMENT_PATTERN)}, '')"
    )
    metadata = project(
        fragments,
        "file_pos",
        is_tag=f"line_text RLIKE {literal(_TAG_REMAINDER_PATTERN)}",
        marks=f"array_distinct(regexp_extract_all({outside_sections}, {literal(_SECTION_DELIMITER_PATTERN)}, 0))",
    )
    numbered = project(
        add_row_numbers(checkpoint(metadata), [], ["file_pos"]),
        *metadata.columns,
        piece_no="row_no",
    )

    unmatched_delimiters = add_row_numbers(
        numbered.filter("size(marks) > 0").select("piece_no", "marks"), [], ["piece_no"]
    )
    previous = project(
        unmatched_delimiters, row_no="row_no + 1", opened_in="piece_no", opened="marks"
    )
    closes_section = " OR ".join(
        f"array_contains(opened, '{start}') AND array_contains(marks, '{end}')"
        for start, end in (("<![CDATA[", "]]>"), ("<!--", "-->"))
    )
    in_section = project(
        unmatched_delimiters.join(previous, "row_no").filter(closes_section),
        piece_no="explode(sequence(opened_in + 1, piece_no))",
    )

    # Gaps and islands: piece_no - row_no is constant within a consecutive run. Each run merges into the preceding fragment.
    continuations = add_row_numbers(
        in_section.union(numbered.filter("NOT is_tag").select("piece_no")).distinct(),
        [],
        ["piece_no"],
    )
    runs = continuations.selectExpr(
        "piece_no - row_no AS run_no",
        "explode(array(piece_no - 1, piece_no)) AS member",
    )
    run_members = runs.toDF("run_no", "piece_no").distinct()
    return checkpoint(
        numbered.join(run_members, "piece_no").select("file_pos", "run_no")
    )
