"""Read and write headerless delimited UTF-8 files that round-trip text losslessly.

Fields containing the separator, a double quote or a line break are double-quoted, with embedded
quotes doubled. Whitespace is not trimmed, and backslashes are not escape characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to U+0000, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, separator: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with delimited files. Null and '' are both written as an empty field."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.csv(path, mode="overwrite", sep=separator, **_CSV_OPTIONS)


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str
) -> DataFrame:
    """Read delimited files, failing on any row that does not match the schema. Empty fields are null.

    Fields may contain line breaks, so files are read in parallel but are not splittable.
    """
    return spark.read.csv(
        path, schema, sep=separator, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
