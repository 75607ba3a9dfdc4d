"""Run vectorized functions over a corpus in size-bounded chunks and join the results back to its rows.

Operators work on narrow rows that carry ``ROW_KEY`` instead of the text. The key is never null and
distinguishes different texts with the same ``doc_id``. A null ``doc_id`` sorts last.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tonemill.llm.arrays import slice_by_budget
from tonemill.operators.relational import lookup_join, project, unique_column_name
from tonemill.session import default_settings
from tonemill.settings import MEBIBYTE
from tonemill.storage import checkpoint

Columns = Mapping[str, np.ndarray | pa.Array | list]

MAX_DOC_ID = (1 << 63) - 1
ROW_KEY = {
    "doc_key": f"nvl(bigint(doc_id), {MAX_DOC_ID})",
    "text_hash": "xxhash64(text)",
}

_CHUNK_BYTES = MEBIBYTE
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark keeps the plan strings of its last thousand queries in memory, and operators run hundreds of queries.
    "spark.sql.maxPlanStringLength": "2000",
}


def materialize(df: DataFrame, **metrics: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return checkpoint(df, **metrics)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * _CHUNK_BYTES)


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ``ROW_KEY`` columns, ``text`` and any extra columns."""
    return project(docs, *extra_columns, **ROW_KEY, text="string(text)")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about a megabyte of data in ``column``. Individual texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_budget(row_sizes, _CHUNK_BYTES):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow chunks."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_chunks(batches, column)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each Arrow chunk."""
    return map_batches(df, partial(map, func), schema, column)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of dict records. Intended for record-at-a-time file I/O."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(record for batch in batches for record in batch.to_pylist()):
            buffer.append(record)
            buffer_size += _ROW_OVERHEAD_BYTES + sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if buffer_size >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Return a column that applies ``func`` to ``text`` as an Arrow UDF, one chunk at a time."""
    limit_arrow_batch_size(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(
        col("text").cast("string")
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    struct_name = unique_column_name(df, "new_fields")
    struct_df = df.withColumn(struct_name, struct_column)
    fields = struct_df.schema[struct_name].dataType.names
    return struct_df.withColumns(
        {field: col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def join_materialized(
    df: DataFrame,
    materialized_df: DataFrame,
    how: str = "left",
    key: Mapping[str, str] = ROW_KEY,
    where: str = "true",
) -> DataFrame:
    """Join a DataFrame of any schema to a materialized table, optionally filtering that table with ``where``.

    ``key`` maps the table's join key columns to expressions over ``df``. The table's other columns
    replace any columns of ``df`` with the same names.
    """
    key_aliases = {key_column: unique_column_name(df, key_column) for key_column in key}
    keyed_df = df.withColumns(
        {key_aliases[key_column]: F.expr(expr) for key_column, expr in key.items()}
    )
    value_columns = [
        column
        for column in materialized_df.columns
        if column not in key and how in ("left", "inner")
    ]
    struct_name = unique_column_name(keyed_df, "attached")
    lookup_df = materialized_df.where(where).select(
        *(col(key_column).alias(alias) for key_column, alias in key_aliases.items()),
        *([struct(*value_columns).alias(struct_name)] if value_columns else []),
    )
    joined_df = lookup_join(
        keyed_df,
        lookup_df,
        list(key_aliases.values()),
        how,
        no_larger_than=materialized_df,
    ).drop(*key_aliases.values())
    return (
        with_struct_fields(joined_df, col(struct_name)).drop(struct_name)
        if value_columns
        else joined_df
    )


def select_one_row_per_key(
    docs: DataFrame, keys_df: DataFrame, key: Mapping[str, str] = ROW_KEY
) -> DataFrame:
    """Return exactly one row of ``docs`` for each key in the materialized ``keys_df``.

    Its ``row_count`` column gives the number of rows with each key. Only rows with duplicate keys are
    shuffled. Ties are broken by keeping the row whose JSON representation sorts first.
    """
    unique_df = join_materialized(
        docs, keys_df, "left_semi", key, where="row_count = 1"
    )
    if keys_df.where("row_count > 1").isEmpty():
        return unique_df
    duplicates_df = join_materialized(
        docs, keys_df, "left_semi", key, where="row_count > 1"
    ).select(struct(*map(F.expr, key.values())).alias("key"), struct("*").alias("row"))
    deduplicated_df = duplicates_df.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))
