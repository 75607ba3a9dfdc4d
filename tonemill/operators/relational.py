"""Helpers for building plans from SQL expressions, and skew-tolerant joins."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    nvl,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tonemill.functions.sizes import estimate_table_bytes
from tonemill.functions.sql import Scalar, literals, quoted, struct
from tonemill.settings import BROADCAST_BYTES, MEBIBYTE
from tonemill.storage import checkpoint, get_write_metrics

# Keys are counted in this many hash slots per shuffle partition, so few other keys collide with a hot key.
_SLOTS_PER_PARTITION = 64

# A hot key's salt buckets land in random partitions, so each must be well below the average partition size.
_SALTS_PER_FAIR_SHARE = 8

# Below this much input per core, file splits alone leave cores idle.
_BYTES_PER_CORE = 8 * MEBIBYTE


def aliased_columns(**columns: str) -> list[Column]:
    """Convert each named SQL expression to an aliased column."""
    return [expr(f"{expression} AS {name}") for name, expression in columns.items()]


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **columns: str
) -> DataFrame:
    """Group by the key expressions and compute each named SQL aggregate."""
    return rows.groupBy(*map(expr, keys)).agg(*aliased_columns(**columns))


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by each named SQL expression."""
    return rows.selectExpr(
        *kept, *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except ``excluded``, quoted for use in SQL expressions."""
    return [quoted(name) for name in rows.columns if name not in excluded]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to a temporary column name until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Scalar]], schema: str
) -> DataFrame:
    """Build a small DataFrame from SQL literals. Unlike ``createDataFrame``, this needs no Python task."""
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def estimate_stored_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a stored table, or a filter or aggregate of one, without running a job.

    The estimate does not account for ``explode``, so checkpoint exploded rows first.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def in_memory_bytes(table: DataFrame) -> int:
    """Return the table's size as in-memory rows, which can be thousands of times its stored size.

    Uses write metrics if the table was just written. Otherwise, measures it in one pass and caches the result.
    """
    if metrics := get_write_metrics(table):
        return metrics["row_bytes"]
    cache_entry = _size_cache_entry(
        hash(
            (
                table.semanticHash(),
                estimate_stored_bytes(table),
                *sorted(table.inputFiles()),
            )
        )
    )
    if not cache_entry:
        cache_entry.append(
            coalesce_if_tiny(table)
            .selectExpr(estimate_table_bytes(table.schema))
            .collect()[0][0]
        )
    return cache_entry[0]


def row_count(table: DataFrame) -> int:
    """Return the row count, using write metrics to avoid a job if the table was just written."""
    metrics = get_write_metrics(table)
    return metrics["row_count"] if metrics else table.count()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's stored and in-memory sizes are both within the broadcast limit."""
    limit = BROADCAST_BYTES.of(table.sparkSession)
    return estimate_stored_bytes(table) <= limit and in_memory_bytes(table) <= limit


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all cores before costly text processing; a large one is not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *key)
        if estimate_stored_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a table under 1 MiB to one partition so that grouping it needs no shuffle."""
    return rows.coalesce(1) if estimate_stored_bytes(rows) < MEBIBYTE else rows


def materialize_if_large(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate of a stored table for ``lookup_join``.

    Spark estimates the aggregate to be as large as its input. If that would rule out a broadcast, checkpoint
    it to get its actual size, which is far cheaper than shuffling the other side unnecessarily.
    """
    is_small = estimate_stored_bytes(aggregated) <= BROADCAST_BYTES.of(
        aggregated.sparkSession
    )
    return aggregated if is_small else checkpoint(aggregated)


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join to keep a stored table off the driver, unless it takes under 1 MiB in memory.

    Spark plans by compressed size and could otherwise auto-broadcast either side of the join.
    """
    return table if in_memory_bytes(table) < MEBIBYTE else table.hint("merge")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    no_larger_than: DataFrame | None = None,
    salt: str | None = None,
    hot: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table without skew.

    A table within the broadcast limit is broadcast to avoid a shuffle. For a larger one, the join keys
    in ``rows`` are counted first. A key with more rows than an average shuffle partition is then salted
    across as many partitions as it needs, and only those keys are replicated in the lookup table.

    ``no_larger_than`` is a stored table that bounds the size of a derived one. ``salt`` is a numeric expression
    that varies among a key's rows; it defaults to a hash of the partition ID and the integer columns.
    When joining the same rows repeatedly, pass the result of ``find_hot_keys`` as ``hot`` to avoid recounting.
    """
    if fits_broadcast(table if no_larger_than is None else no_larger_than):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, salt=salt, hot=hot)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    salt: str | None = None,
    hot: Sequence[tuple[int, int]] | None = None,
    in_one_plan: bool = False,
) -> DataFrame:
    """Shuffle-join rows to a table of any size, salting hot keys as described in ``lookup_join``.

    The table is never broadcast, however well it compresses. With ``in_one_plan``, keys are counted in the
    join's query plan, so the count and the join reuse the broadcasts that ``rows`` depends on.
    """
    slot_col, salt_count_col, salt_col = (
        unique_column_name(rows, name)
        for name in ("key_slot", "salt_count", "join_salt")
    )
    # Only adaptive execution finishes the count before the timeout starts for the broadcast below.
    if (
        in_one_plan
        and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    ):
        salt_counts = _hot_slots(rows, on).toDF(slot_col, salt_count_col)
    elif hot := find_hot_keys(rows, on) if hot is None else hot:
        salt_counts = literal_dataframe(
            rows.sparkSession, sorted(hot), f"{slot_col} BIGINT, {salt_count_col} INT"
        )
    else:
        return rows.join(table.hint("merge"), list(on), how)

    # At most one slot per shuffle partition can be hot, which bounds this broadcast.
    hot_slots = broadcast(salt_counts)

    def add_salt(df: DataFrame, salt_value: Column) -> DataFrame:
        with_salt_counts = df.withColumn(
            slot_col, _hash_slot(rows.sparkSession, on)
        ).join(hot_slots, slot_col, "left")
        return with_salt_counts.withColumn(salt_col, salt_value).drop(
            slot_col, salt_count_col
        )

    # Equal keys of different types would hash to different slots.
    cast_table = table.withColumns(
        {key: col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in on}
    )
    replicated = add_salt(
        cast_table, expr(f"explode(sequence(0, nvl({salt_count_col}, 1) - 1))")
    ).hint("merge")
    integer_cols = [
        quoted(column.name)
        for column in rows.schema
        if isinstance(column.dataType, IntegralType)
    ]
    salt_source = expr(salt) if salt else F.hash(spark_partition_id(), *integer_cols)
    return (
        add_salt(rows, pmod(salt_source, nvl(salt_count_col, lit(1))))
        .join(replicated, [*on, salt_col], how)
        .drop(salt_col)
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[tuple[int, int]]:
    """Return (hash slot, salt count) pairs for keys that would overload a shuffle partition."""
    return _hot_slots(rows, on).collect()


def with_totals(rows: DataFrame, source: DataFrame, /, **totals: str) -> DataFrame:
    """Add the named global aggregates of ``source`` to every row, using one scalar subquery."""
    subquery = source.selectExpr(struct(**totals)).scalar()
    original_cols = columns_except(rows)
    return rows.withColumn("totals", subquery).selectExpr(*original_cols, "totals.*")


@lru_cache(maxsize=1024)
def _size_cache_entry(plan_and_files: int) -> list[int]:
    """Return the mutable cache entry for a table's size.

    Keyed by a hash, because keying on the DataFrame itself would keep its plan alive in the JVM.
    """
    return []


def _hot_slots(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(_hash_slot(rows.sparkSession, on).alias("slot")).count()
    slot_loads = project(
        counts,
        "slot",
        load=f"{shuffle_partitions(rows.sparkSession)} * count / sum(count) OVER ()",
    )
    return slot_loads.filter("load >= 1").selectExpr(
        "slot", f"int({_SALTS_PER_FAIR_SHARE} * load)"
    )


def _hash_slot(spark: SparkSession, key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(_SLOTS_PER_PARTITION * shuffle_partitions(spark)))
