"""Read text files into DataFrames with a sort key that preserves line order."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.relational import lookup_join, materialize_if_large, project
from tonemill.storage import checkpoint

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33

# No job has this many input splits, so no two splits of a file start in the same offset bucket (``stretch``).
_MAX_SPLITS = 1 << 28


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Return ``line_text`` and an increasing ``file_pos`` for each line of a file, including blank lines.

    Files in a folder are ordered by name. Large files are read once, in parallel splits whose order
    is derived from the file listing, so the lines themselves do not need sorting.
    """
    lines = project(
        spark.read.text(path, lineSep=separator),
        line_text="value",
        file="_metadata.file_path",
        block_start="_metadata.file_block_start",
        place=f"monotonically_increasing_id() % {1 << _ROW_BITS}",
    )
    files = project(
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file", "length"),
        "file",
        file_no="row_number() OVER (ORDER BY file) - 1",
        file_start="sum(length) OVER (ORDER BY file) - length",
        stretch=f"sum(length) OVER () DIV {_MAX_SPLITS} + 1",
    )
    position = f"shiftleft((file_start + block_start) DIV stretch + file_no, {_ROW_BITS}) + place"
    lines_with_offsets = lookup_join(
        lines, materialize_if_large(files), ["file"], "inner"
    )
    return checkpoint(
        lines_with_offsets.selectExpr(f"{position} AS file_pos", "line_text")
    )
