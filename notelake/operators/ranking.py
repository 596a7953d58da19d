"""Ranking and order statistics that avoid moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notelake.scratch import checkpoint


def with_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort all rows and prepend `posicao`, a 1-based global row number.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions.
    Only those sizes, one row per partition, are collected and broadcast.
    """
    sorted_df = checkpoint(rows.orderBy(*order)).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_positions = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = pa.Table.from_pylist(
        [
            {"_partition": partition, "_shift": start - min_id}
            for (partition, _, min_id), start in zip(partition_stats, start_positions)
        ],
        pa.schema({"_partition": pa.int32(), "_shift": pa.int64()}),
    )
    joined_df = sorted_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_partition"
    )
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias("posicao"), *rows.columns
    )


def get_top_n(rows: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the top `count` rows with their `posicao`. Each partition sends only its local top N."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return (
        rows.orderBy(*order)
        .limit(count)
        .select(position.alias("posicao"), *rows.columns)
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], count: int, *order: Column | str
) -> DataFrame:
    """Return the top `count` rows per group with their `posicao`.

    The limit is also applied before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("posicao", position)
        .filter(F.col("posicao") <= count)
        .withColumn("posicao", F.col("posicao").cast("long"))
    )


def with_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each group's size `n` and its two middle values, `low` and `high`, to a histogram.

    Spark's built-in median holds a whole group in one aggregation buffer. A histogram (a `count`
    per value) is aggregated map-side, so only distinct values need sorting, and that sort can
    spill to disk.
    """
    window = Window.partitionBy(*keys)
    twice_running_count = 2 * F.col("_up_to")
    group_size = F.col("n")
    return (
        histogram.withColumn("_up_to", F.sum("count").over(window.orderBy(value)))
        .withColumn("n", F.sum("count").over(window))
        .withColumns(
            {
                "low": F.min(
                    F.when(twice_running_count >= group_size, F.col(value))
                ).over(window),
                "high": F.min(
                    F.when(twice_running_count > group_size, F.col(value))
                ).over(window),
            }
        )
        .drop("_up_to")
    )


def medians(histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the size (`n`) and exact median (`mediana`) of each group in a histogram."""
    median = ((F.col("low") + F.col("high")) / 2).alias("mediana")
    return (
        with_median_bounds(histogram, keys, value).select(*keys, "n", median).distinct()
    )
