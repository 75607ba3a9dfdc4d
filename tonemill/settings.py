"""Size limits. Each is a Spark setting, so it can be tuned per cluster with ``--conf``.

Limits never affect results. A job that exceeds one either falls back to a fully partitioned plan or fails.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this uncompressed size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.tonemill.broadcastBytes", 32 * MEBIBYTE)

# Up to this many stop words and stem rules are inlined as literals in the plan; larger sets are joined.
INLINE_ENTRIES = IntSetting("spark.tonemill.inlineEntries", 100_000)

# Bytes of stored text per feature-encoding task. Each task sorts about 60x this size in matched words.
ENCODE_BYTES = IntSetting("spark.tonemill.encodeBytes", 2 * MEBIBYTE)

# Use MLlib if one pass's gradients, across all tasks, total at most this size; wider models are fitted in slices.
GRADIENT_BYTES = IntSetting("spark.tonemill.gradientBytes", MEBIBYTE)

# Fitting holds about 40 copies of the weights, so models with more features than this are rejected.
MAX_FEATURES = IntSetting("spark.tonemill.maxFeatures", 1 << 25)

# Incremental tables up to this size are rewritten on every batch; larger ones accumulate deltas.
REWRITE_BYTES = IntSetting("spark.tonemill.rewriteBytes", 64 * MEBIBYTE)
