"""Weight and body composition time series, derived from the label table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once
from notelake.functions.dates import is_in_calendar, to_month_key
from notelake.functions.numbers import (
    decimal_comma,
    weighted_sum_exceeds,
    exact_sort_key,
    number,
)
from notelake.operators.health import extract_weight_readings
from notelake.operators.labels import BODY_FAT, WEIGHT, filter_valid_dates, day_value
from notelake.operators.series import (
    clipped_moving_average,
    interpolate_time,
    resample_daily,
)
from notelake.schemas import DAY_KEY


def daily_weight_series(labels: DataFrame) -> DataFrame:
    """Resample weight daily between each owner's first and last reading in the calendar range."""
    readings = extract_weight_readings(labels).filter(is_in_calendar(F.col("data")))
    return resample_daily(readings, ["owner_id"], "data", "peso")


def smoothed_weight_trend(
    labels: DataFrame, decay: float = 0.9, clip_kg: float = 3.0
) -> DataFrame:
    """Return each reading with a moving average that one outlier shifts by less than `clip_kg`."""
    return clipped_moving_average(
        extract_weight_readings(labels),
        "owner_id",
        "data",
        "peso",
        "tendencia",
        decay,
        clip_kg,
    )


def weight_outliers(
    labels: DataFrame, days: int = 14, min_readings: int = 3
) -> DataFrame:
    """Return readings more than 10% away from the rolling median over `days` days on each side."""
    window = (
        Window.partitionBy("owner_id")
        .orderBy(F.unix_date("data"))
        .rangeBetween(-days, days)
    )
    num_readings = F.size("around")
    low, high = (
        F.get("around", F.floor(i / 2).cast("int"))["text"]
        for i in (num_readings - 1, num_readings)
    )
    reading_terms = [(F.col("exato"), 20)]
    is_too_high = weighted_sum_exceeds(reading_terms, [(low, 11), (high, 11)])
    is_too_low = weighted_sum_exceeds([(low, 9), (high, 9)], reading_terms)
    return (
        extract_weight_readings(labels)
        .withColumn(
            "around", F.collect_list(exact_sort_key(F.col("exato"))).over(window)
        )
        .withColumn("around", evaluate_once(F.sort_array("around")))
        .filter((num_readings >= min_readings) & (is_too_high | is_too_low))
        .select(
            "owner_id",
            "data",
            "peso",
            ((number(low) + number(high)) / 2).alias("mediana"),
            num_readings.cast("long").alias("leituras"),
        )
    )


def lean_mass_trend(labels: DataFrame) -> DataFrame:
    """Compute mean lean mass per owner and month from interpolated weight and body fat."""
    body_fat_pct = F.regexp_replace(day_value(BODY_FAT), r"%\z", "")
    readings = labels.groupBy(*DAY_KEY).agg(
        decimal_comma(day_value(WEIGHT)).alias("peso"),
        decimal_comma(body_fat_pct).alias("gordura"),
    )
    owner_window = Window.partitionBy("owner_id").orderBy("mes")
    return (
        interpolate_time(
            filter_valid_dates(readings), ["owner_id"], "data", ["peso", "gordura"]
        )
        .dropna(subset=["peso", "gordura"])
        .groupBy("owner_id", to_month_key(F.col("data")).alias("mes"))
        .agg(
            F.count("*").alias("dias"),
            F.avg("peso").alias("peso_medio"),
            F.avg("gordura").alias("gordura_media"),
            F.avg(F.col("peso") * (1 - F.col("gordura") / 100)).alias("massa_magra"),
        )
        .withColumn("massa_magra_anterior", F.lag("massa_magra").over(owner_window))
    )
