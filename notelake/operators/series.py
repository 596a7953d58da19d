"""Interpolation, resampling and smoothing for daily time series with gaps.

A series has at most one row per day, so its size is bounded by its date range regardless of how
many notes its owner has. This makes it safe to sort a whole series in one task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def _interpolate_linear(day: Column, start: Column, end: Column) -> Column:
    """Linearly interpolate the value at `day` between two (day, value) points."""
    fraction = F.try_divide(
        F.datediff(day, start["day"]), F.datediff(end["day"], start["day"])
    )
    return start["value"] + (end["value"] - start["value"]) * fraction


def _point(day: str, value: str) -> Column:
    return F.struct(F.col(day).alias("day"), F.col(value).alias("value"))


def interpolate_time(
    rows: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]
) -> DataFrame:
    """Fill nulls by linear interpolation over elapsed days, without adding rows.

    Leading nulls are kept and trailing nulls are forward-filled. The next value is found with a
    running window in descending order, because an unbounded following frame takes quadratic time.
    """
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def fill_nulls(value: str) -> Column:
        last_point = F.last(
            F.when(F.col(value).isNotNull(), _point(day, value)), ignorenulls=True
        )
        prev_point = last_point.over(window.orderBy(day))
        next_point = last_point.over(window.orderBy(F.desc(day)))
        interpolated = _interpolate_linear(F.col(day), prev_point, next_point)
        return F.coalesce(F.col(value), interpolated, prev_point["value"])

    return rows.withColumns({value: fill_nulls(value) for value in values})


def resample_daily(
    readings: DataFrame, keys: Sequence[str], day: str, value: str
) -> DataFrame:
    """Resample each series to one row per day from its first reading to its last.

    Gaps are linearly interpolated, and `medido` flags the original readings. Each reading is
    exploded into the days up to the next one, so the generated rows are never shuffled.
    """
    start, end = F.col("_start"), F.col("_end")
    last_day = F.coalesce(F.date_sub(end["day"], 1), start["day"])
    is_measured = F.col(day) == start["day"]
    filled_value = F.when(is_measured, start["value"]).otherwise(
        _interpolate_linear(F.col(day), start, end)
    )
    return (
        readings.withColumn("_start", _point(day, value))
        .withColumn("_end", F.lead(start).over(Window.partitionBy(*keys).orderBy(day)))
        .withColumn(
            day, F.explode(F.sequence(F.unix_date(start["day"]), F.unix_date(last_day)))
        )
        .withColumn(day, F.date_from_unix_date(day))
        .select(*keys, day, filled_value.alias(value), is_measured.alias("medido"))
    )


def clipped_moving_average(
    readings: DataFrame,
    key: str,
    day: str,
    value: str,
    output: str,
    decay: float,
    max_delta: float,
) -> DataFrame:
    """Compute an exponential moving average, clipping each reading's deviation to `max_delta`.

    The previous average's weight decays by a factor of `decay` per elapsed day. Clipping makes
    each step depend on the previous one, which window functions can't express. Spark sorts the
    series, and each task iterates over its batches, keeping only the previous row as state.
    """

    def compute_ema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key = prev_day = ema = None
        for batch in batches:
            ema_values = []
            columns = (batch[key], batch[day].cast(pa.int32()), batch[value])
            for row_key, row_day, reading in zip(
                *(column.to_pylist() for column in columns)
            ):
                if ema is None or row_key != prev_key:
                    ema = reading
                else:
                    clipped_delta = max(-max_delta, min(max_delta, reading - ema))
                    ema += (1 - decay ** (row_day - prev_day)) * clipped_delta
                prev_key, prev_day = row_key, row_day
                ema_values.append(ema)
            yield batch.append_column(output, pa.array(ema_values, pa.float64()))

    sorted_df = (
        readings.select(key, day, value).repartition(key).sortWithinPartitions(key, day)
    )
    schema = StructType([*sorted_df.schema, StructField(output, DoubleType())])
    return sorted_df.mapInArrow(compute_ema, schema)
