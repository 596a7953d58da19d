"""Approximate statistics across all owners, using fixed-size sketches that merge map-side."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.dates import date_key_to_month_key, to_month_key
from notelake.operators.labels import filter_valid_dates

# With 2^13 retained hashes, counts are exact up to 8,192 and have a 1.1% standard error beyond.
DISTINCT_SKETCH_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# With this many counters, a food's count error is less than 0.04% of the month's items.
FREQUENT_ITEM_COUNTERS = 10_000


def approx_food_reach(items: DataFrame) -> DataFrame:
    """Return each food's exact mention count and approximate distinct owners and owner-days."""

    def approx_distinct(*columns: str) -> Column:
        sketch = F.theta_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS)
        return F.theta_sketch_estimate(sketch)

    return (
        items.filter(F.col("alimento").isNotNull())
        .groupBy("alimento")
        .agg(
            F.count("*").alias("mencoes"),
            approx_distinct("owner_id").alias("donos"),
            approx_distinct("owner_id", "data_referencia").alias("dias"),
        )
    )


def approx_intake_percentiles(health: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of daily calorie intake, per month and 10-year age bucket."""
    age = F.col("idade")
    calories_consumed = F.col("caloria_consumida")
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        calories_consumed, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        health.filter((calories_consumed > 0) & (age >= 0))
        .groupBy(
            date_key_to_month_key(F.col("data_referencia")).alias("mes"),
            (age - age % 10).alias("faixa_etaria"),
        )
        .agg(
            F.count("*").alias("dias"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_foods(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the foods estimated to account for at least `min_share` of each month's items.

    The sketch never undercounts, so there are no false negatives, but foods just below the
    threshold may be included.
    """
    # At most 1 / min_share foods can qualify; request twice as many to allow for overcounting.
    top_foods = F.call_function(
        "approx_top_k",
        "alimento",
        F.lit(math.ceil(2 / min_share)),
        F.lit(FREQUENT_ITEM_COUNTERS),
    )
    return (
        filter_valid_dates(items.filter(F.col("alimento").isNotNull()))
        .groupBy(to_month_key(F.col("data")).alias("mes"))
        .agg(F.count("*").alias("itens_no_mes"), top_foods.alias("leaders"))
        .select("mes", F.inline("leaders").alias("alimento", "mencoes"), "itens_no_mes")
        .filter(F.col("mencoes") / F.col("itens_no_mes") >= min_share)
    )
