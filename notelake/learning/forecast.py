"""Short-term weight forecast per owner: a recent level plus a regularised long-term slope.

Both are computed from weighted sums, so a single aggregation fits all owners.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notelake.operators.health import extract_weight_readings

# Daily exponential decay of a reading's sample weight, for the level and for the slope.
LEVEL_DECAY = 0.8
SLOPE_DECAY = 0.97
# Ridge penalty, in squared days, that shrinks the slope towards zero for short histories.
SLOPE_PENALTY = 1500.0
MAX_TREND_DAYS = 60
# Readings that deviate from the recent median by more than this fraction are treated as typos.
RECENT_READINGS = 9
PLAUSIBLE_DEVIATION = 0.25


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def forecast_weight(
    labels: DataFrame, horizon: int = 14, held_out_days: int = 0, min_readings: int = 10
) -> DataFrame:
    """Forecast each owner's weight for `horizon` days after the forecast origin.

    The origin is `held_out_days` before the owner's last reading. Readings after it are excluded
    from training and returned as `peso_medido` for evaluation.
    """
    owner_window = Window.partitionBy("owner_id")
    day, body_weight = F.col("day"), F.col("peso")
    is_training = day <= 0
    recency_rank = F.count_if(is_training).over(owner_window.orderBy(F.desc("data")))
    recent_median = F.median(
        F.when(F.col("recency").between(1, RECENT_READINGS), body_weight)
    ).over(owner_window)
    is_inlier = is_training & (
        F.abs(body_weight - F.col("typical")) <= PLAUSIBLE_DEVIATION * F.col("typical")
    )
    history = (
        extract_weight_readings(labels)
        .withColumn(
            "origin", F.date_sub(F.max("data").over(owner_window), held_out_days)
        )
        .withColumn("day", F.datediff("data", "origin").cast("long"))
        .withColumn("recency", recency_rank)
        .withColumn("typical", recent_median)
        .withColumn(
            "age",
            F.when(is_inlier, F.max(F.when(is_inlier, day)).over(owner_window) - day),
        )
    )

    age = F.col("age")
    level_weight = F.pow(LEVEL_DECAY, age)
    slope_weight = F.pow(SLOPE_DECAY, age)
    covariation = F.sum(slope_weight * age * body_weight) - F.sum(
        slope_weight * age
    ) * _weighted_mean(body_weight, slope_weight)
    variation = F.sum(slope_weight * age * age) - F.sum(
        slope_weight * age
    ) * _weighted_mean(age, slope_weight)
    fits = history.groupBy("owner_id", "origin").agg(
        F.count_if(is_training).alias("readings"),
        _weighted_mean(body_weight, level_weight).alias("level"),
        _weighted_mean(day, level_weight).alias("level_day"),
        (-covariation / (variation + SLOPE_PENALTY)).alias("slope"),
        F.map_from_entries(
            F.collect_list(F.when(~is_training, F.struct(day, body_weight)))
        ).alias("later"),
    )

    trend = F.col("slope") * F.least(day - F.col("level_day"), F.lit(MAX_TREND_DAYS))
    return (
        fits.filter(F.col("readings") >= min_readings)
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "owner_id",
            F.date_add("origin", day).alias("data"),
            F.try_element_at("later", day.cast("long")).alias("peso_medido"),
            (F.col("level") + trend).alias("peso_previsto"),
        )
    )
