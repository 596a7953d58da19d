"""Distributed running totals for windows that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.scratch import stage


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the inclusive running sum of `value_col` per `keys`, sorted by `order_by`.

    Range partitioning splits a hot key into many segments. One window sums within each segment,
    and a second, over one row per segment, adds the total of the preceding segments. The partitions
    are materialised first because Spark samples to choose the range bounds. `df` is read twice.
    """
    segment = F.struct(*keys, F.spark_partition_id().alias("range"))
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn("_stretch", segment)
    )
    offset_window = (
        Window.partitionBy(*(F.col("_stretch")[key] for key in keys))
        .orderBy("_stretch.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_offsets = (
        partitioned.groupBy("_stretch")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_stretch",
            F.coalesce(F.sum("_sum").over(offset_window), F.lit(0)).alias("_carried"),
        )
    )
    segment_window = Window.partitionBy("_stretch").orderBy(*order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.withColumn("_within", F.sum(value_col).over(running_window))
        .join(segment_offsets, "_stretch")
        .select(*df.columns, (F.col("_carried") + F.col("_within")).alias(output_col))
    )
