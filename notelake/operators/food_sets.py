"""Frequent itemset mining for foods and exercises logged on the same day.

Itemsets are generated level by level (Apriori; Agrawal and Srikant, 1994) and counted with day
bitmaps (as in Eclat; Zaki, 2000). MLlib's FP-growth is unsuitable because it can't limit itemset
size: a folder shared by many people has dozens of common foods each day, and all their subsets
would be mined.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.operators.labels import filter_valid_dates
from notelake.operators.skew import repartition_scan
from notelake.scratch import stage

# A block covers 64 consecutive days for one owner. The `days` bitmap has one bit per day.
BLOCK_KEY = ["owner_id", "block"]


def _build_day_bitmaps(items: DataFrame) -> DataFrame:
    """Build a `days` bitmap per block and food, marking the days on which the food occurs."""
    return (
        filter_valid_dates(items.dropna(subset="alimento"))
        .groupBy(
            "owner_id", F.floor(F.unix_date("data") / 64).alias("block"), "alimento"
        )
        .agg(F.expr("bit_or(shiftleft(1L, pmod(unix_date(data), 64)))").alias("days"))
    )


def _day_count() -> Column:
    return F.sum(F.bit_count("days")).alias("dias")


def _extend_itemsets(itemsets: DataFrame, item_columns: list[str]) -> DataFrame:
    """Extend each itemset with each `later` food in its block that co-occurs on at least one day."""
    remaining_foods = F.col("later")
    food = F.col("food")
    return (
        itemsets.select("*", F.posexplode(remaining_foods).alias("place", "food"))
        .select(
            *item_columns[:-1],
            food["alimento"].alias(item_columns[-1]),
            F.col("days").bitwiseAND(food["days"]).alias("days"),
            F.slice(remaining_foods, F.col("place") + 2, F.size(remaining_foods)).alias(
                "later"
            ),
        )
        .filter(F.col("days") != 0)
    )


def frequent_food_sets(
    items: DataFrame, min_support: float = 0.02, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to `max_size` foods with support of at least `min_support` over owner-days.

    Blocks keep only individually frequent foods. Their number is bounded by the mean number of
    foods per day divided by `min_support`, regardless of the data volume overall or per owner. Only
    frequent itemsets are extended, and counts are partially aggregated before the shuffle.
    """
    bitmaps = stage(_build_day_bitmaps(items))
    logged_days = bitmaps.groupBy(*BLOCK_KEY).agg(F.bit_or("days").alias("days"))
    total_days = logged_days.agg(_day_count()).first()["dias"] or 0
    is_frequent = F.col("dias") >= math.ceil(total_days * Fraction(str(min_support)))

    def find_frequent(itemsets: DataFrame, item_columns: list[str]) -> DataFrame:
        return stage(
            itemsets.groupBy(*item_columns).agg(_day_count()).filter(is_frequent)
        )

    frequent_foods = find_frequent(bitmaps, ["alimento"])
    blocks = stage(
        bitmaps.join(frequent_foods, "alimento", "left_semi")
        .groupBy(*BLOCK_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("alimento", "days"))).alias("later"))
    )

    item_columns, levels = ["food_1"], []
    all_days_mask = F.lit(-1).cast("long")
    itemsets = _extend_itemsets(
        repartition_scan(blocks).withColumn("days", all_days_mask), item_columns
    )
    for size in range(2, max_size + 1):
        item_columns = [*item_columns, f"food_{size}"]
        candidates = _extend_itemsets(itemsets, item_columns)
        frequent_itemsets = find_frequent(candidates, item_columns)
        levels.append(
            frequent_itemsets.select(F.array(*item_columns).alias("foods"), "dias")
        )
        itemsets = candidates.join(frequent_itemsets, item_columns, "left_semi")

    support = F.col("dias") / total_days
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("alimento", F.explode("foods"))
        .join(frequent_foods.select("alimento", support.alias("share")), "alimento")
        .groupBy("foods", "dias")
        .agg(F.product("share").alias("if_independent"))
        .select(
            F.array_join("foods", " + ").alias("alimentos"),
            F.size("foods").cast("long").alias("tamanho"),
            "dias",
            support.alias("suporte"),
            (support / F.col("if_independent")).alias("lift"),
        )
    )
