"""Utilities for detecting and mitigating data skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# After excluding this many of the most frequent keys, no key can hold more than 0.02% of the rows.
COMMON_KEYS = 5000
# Skewed keys are tracked by hash bucket, which bounds the collected list at any data size.
KEY_BUCKETS = 50_000


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def skew_aware_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a very large scan with a few hot keys to a lookup table with one row per key.

    A small lookup table is broadcast. For a larger one, only the `COMMON_KEYS` most frequent keys
    are broadcast, so most of the scan still avoids a shuffle and the remainder has no hot keys.
    This reads `rows` twice, plus a third time unless `key_counts` provides each key's `count`.
    """
    keys = list(keys)
    if _fits_broadcast(lookup):
        return rows.join(lookup, keys, "left")
    key_counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
    hot_keys = (
        key_counts.orderBy(F.desc("count"))
        .limit(COMMON_KEYS)
        .select(F.xxhash64(*keys))
        .collect()
    )
    # Build a single SQL string, since each literal column would need a separate JVM call.
    hashes = ", ".join(f"{value}L" for (value,) in hot_keys) or "0L"
    is_hot_key = F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")
    broadcast_joined = rows.filter(is_hot_key).join(
        F.broadcast(lookup.filter(is_hot_key)), keys, "left"
    )
    return broadcast_joined.unionByName(
        rows.filter(~is_hot_key).join(lookup, keys, "left")
    )


def join_hot_keys(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with few rows per key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed partition only when both sides were shuffled for the
    join itself. A summary just grouped by the keys would reuse its partitioning, leaving the hot
    key in one task. Joining on a struct of the keys avoids that. Null keys match each other.
    """
    value_columns = [name for name in summary.columns if name not in keys]
    keyed_summary = summary.select(F.struct(*keys).alias("_key"), *value_columns)
    return rows.join(keyed_summary, F.struct(*keys) == F.col("_key"), how).drop("_key")


class KeySkewStats(NamedTuple):
    """A predicate for rows with skewed keys, and the matching and non-matching row counts."""

    is_large: Column
    large_rows: int
    small_rows: int


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> KeySkewStats:
    """Detect keys with too many rows to process safely in one task, reading only the key columns.

    A key is skewed if it exceeds `max_rows_per_key` or would fill over half of a shuffle partition.
    Other keys in the same hash bucket are also treated as skewed. If there are no skewed keys, the
    predicate is a constant, so Spark prunes the branch of the plan that handles them.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS})"
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = F.least(
        F.lit(max_rows_per_key), F.col("total") / num_partitions / 2
    )
    total_rows, skewed_buckets = (
        rows.groupBy(*keys)
        .count()
        .groupBy(F.expr(bucket_expr).alias("bucket"))
        .agg(F.sum("count").alias("rows"), F.max("count").alias("largest_key"))
        .agg(
            F.zeroifnull(F.sum("rows")).alias("total"),
            F.collect_list(F.struct("bucket", "rows", "largest_key")).alias("buckets"),
        )
        .select(
            "total",
            F.filter("buckets", lambda bucket: bucket["largest_key"] > skew_threshold),
        )
        .first()
    )
    bucket_ids = ", ".join(str(bucket["bucket"]) for bucket in skewed_buckets)
    is_skewed = (
        F.expr(f"{bucket_expr} IN ({bucket_ids})") if skewed_buckets else F.lit(False)
    )
    skewed_rows = sum(bucket["rows"] for bucket in skewed_buckets)
    return KeySkewStats(is_skewed, skewed_rows, total_rows - skewed_rows)


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row processing.

    Spark splits a scan by bytes, so a few megabytes of compressed text become one task regardless
    of parsing cost. A scan that already has enough partitions is returned unchanged, as is a plan
    with a shuffle, whose partitions can't be counted without executing it.
    """
    if scan._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan
