"""Data quality audits for anomalous, duplicate and dropped rows."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.dates import to_date_key, real_date
from notelake.functions.numbers import weighted_sum_exceeds, exact_sort_key, number
from notelake.operators.facts import sum_consumed
from notelake.operators.foods import count_portions
from notelake.operators.labels import filter_valid_dates
from notelake.operators.meals import ITEM_PARSERS, parse_items, split_meal_items
from notelake.operators.ranking import with_median_bounds
from notelake.operators.skew import detect_skewed_keys, skew_aware_lookup_join
from notelake.schemas import DAY_KEY, NOTE_KEY
from notelake.scratch import stage

# Target number of rows per task in audit aggregations. It doesn't affect the result.
ROWS_PER_TASK = 250_000

AUDIT_KEY = ["owner_id", "tabela"]
FILE = [*AUDIT_KEY, "nome_arquivo"]
DAY = [*AUDIT_KEY, "data_referencia"]


def _daily_counts_for_small_owners(partitioned_digests: DataFrame) -> DataFrame:
    """Compute daily counts by comparing adjacent sorted rows per file, with no extra shuffle."""
    file_window = Window.partitionBy(*FILE).orderBy("data_referencia", "digest")
    new_file = F.row_number().over(file_window) == 1
    same_date, same_digest = (
        F.lag(name).over(file_window).eqNullSafe(F.col(name))
        for name in ("data_referencia", "digest")
    )
    flags = {"new_file": new_file, "same_date": same_date, "same_digest": same_digest}
    return (
        partitioned_digests.withColumns(flags)
        .groupBy(*DAY)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("same_date") & F.col("same_digest")).alias("repeats"),
            F.count_if(F.col("new_file") | ~F.col("same_date")).alias("files"),
            F.count_if("new_file").alias("new_files"),
        )
    )


def _daily_counts_for_large_owners(digests: DataFrame, tasks: int) -> DataFrame:
    """Compute daily counts, distributing each owner's rows across all tasks at every stage."""
    # Pre-aggregate duplicates per input partition so a heavily duplicated row doesn't cause skew.
    partial_counts = (
        digests.withColumn("split", F.spark_partition_id())
        .repartition(tasks, *NOTE_KEY, "split")
        .groupBy(*digests.columns, "split")
        .count()
    )
    file_counts = (
        partial_counts.repartition(tasks, *NOTE_KEY)
        .groupBy(*FILE, "data_referencia")
        .agg(F.sum("count").alias("rows"), F.count_distinct("digest").alias("distinct"))
        .withColumn("nth", F.row_number().over(Window.partitionBy(*FILE).orderBy(*DAY)))
    )
    return (
        file_counts.repartition(tasks, *DAY_KEY)
        .groupBy(*DAY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.col("rows") - F.col("distinct")).alias("repeats"),
            F.count("*").alias("files"),
            F.count_if(F.col("nth") == 1).alias("new_files"),
        )
    )


def _aggregate_by_owner(days: DataFrame) -> DataFrame:
    is_valid_date = F.col("data").isNotNull()
    return (
        days.withColumn("data", real_date(F.col("data_referencia")))
        .groupBy("tabela", "owner_id")
        .agg(
            F.sum("rows").alias("linhas"),
            F.sum("repeats").alias("repetidas"),
            F.sum("new_files").alias("arquivos"),
            F.sum(F.when(is_valid_date, 0).otherwise(F.col("rows"))).alias(
                "datas_invalidas"
            ),
            F.count_if(is_valid_date & (F.col("files") > 1)).alias("dias_em_conflito"),
            F.max("data").alias("ultimo_dia"),
        )
    )


def bronze_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows, invalid dates and days in multiple files, per bronze table and owner.

    Rows are compared by hash within each file, so no text is shuffled. A row is many times larger
    in memory than in the shuffle, so the partition count is based on the row count rather than on
    the shuffle size that Spark would use.
    """
    table_digests = (
        df.select(
            F.lit(name).alias("tabela"),
            *NOTE_KEY,
            "data_referencia",
            F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("digest"),
        )
        for name, df in tables.items()
    )
    digests = reduce(DataFrame.unionByName, table_digests)
    parallelism = digests.sparkSession.sparkContext.defaultParallelism

    def num_partitions(row_count: int) -> int:
        return max(parallelism, math.ceil(row_count / ROWS_PER_TASK))

    # With a single table the name is a constant, and using it as a key causes an extra shuffle.
    keys = AUDIT_KEY if len(tables) > 1 else ["owner_id"]
    # Partitions are balanced only if each holds many keys.
    skew = detect_skewed_keys(digests, keys, ROWS_PER_TASK // 20)
    small_digests = digests.filter(~skew.is_large).repartition(
        num_partitions(skew.small_rows), *keys
    )
    small_counts = _daily_counts_for_small_owners(small_digests)
    large_counts = _daily_counts_for_large_owners(
        digests.filter(skew.is_large), num_partitions(skew.large_rows)
    )
    return _aggregate_by_owner(small_counts).unionByName(
        _aggregate_by_owner(large_counts)
    )


def calendar_coverage(
    calendar: DataFrame, labels: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the owners with labels and the owners with meal items on each calendar day.

    Days without data are kept with zero counts to expose gaps in the input.
    """
    label_days = labels.select(*DAY_KEY, F.lit(False).alias("is_item"))
    daily_counts = (
        label_days.unionByName(items.select(*DAY_KEY, F.lit(True).alias("is_item")))
        .distinct()
        .groupBy("data_referencia")
        .agg(
            F.count_if(~F.col("is_item")).alias("donos_com_rotulo"),
            F.count_if("is_item").alias("donos_com_refeicao"),
        )
    )
    count_columns = ["donos_com_rotulo", "donos_com_refeicao"]
    return calendar.join(filter_valid_dates(daily_counts), "data", "left").select(
        *calendar.columns, *(F.zeroifnull(name).alias(name) for name in count_columns)
    )


def meal_pattern_usage(meals: DataFrame) -> DataFrame:
    """Count items per parser pattern and raw unit, with the most frequent text as an example.

    An unexpected example indicates a pattern that matches too broadly.
    """
    item = F.col("item")
    pattern = F.coalesce(
        *(
            F.when(parser(item).isNotNull(), name)
            for name, parser in ITEM_PARSERS.items()
        )
    )
    return (
        parse_items(split_meal_items(meals).groupBy("item").count())
        .groupBy(pattern.alias("padrao"), "unidade")
        .agg(
            F.sum("count").alias("itens"),
            F.count("*").alias("textos"),
            F.min(F.struct(-F.col("count"), item))["item"].alias("exemplo"),
        )
    )


def odd_quantities(items: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Return the items whose raw quantity string exactly matches one of `texts`."""
    return items.filter(F.col("quantidade").isin(list(texts)))


def quantity_outliers(
    items: DataFrame, factor: int = 5, min_items: int = 20
) -> DataFrame:
    """Return likely typos: items above `factor` times the median portion for their food and unit."""
    group_keys = ["alimento", "unidade"]
    portions = count_portions(items).withColumn(
        "ordered", exact_sort_key(F.col("quantidade"))
    )
    low, high = F.col("low.text"), F.col("high.text")
    is_outlier = weighted_sum_exceeds(
        [(F.col("quantidade"), 2)], [(low, factor), (high, factor)]
    )
    outliers = stage(
        with_median_bounds(portions, group_keys, "ordered")
        .filter((F.col("n") >= min_items) & is_outlier)
        .withColumn("mediana", (number(low) + number(high)) / 2)
        .select(*group_keys, "quantidade", "amount", "mediana")
    )
    return (
        skew_aware_lookup_join(items, outliers, [*group_keys, "quantidade"])
        .dropna(subset="mediana")
        .select(*DAY_KEY, *group_keys, F.col("amount").alias("quantidade"), "mediana")
    )


def orphan_meal_days(diet: DataFrame, labels: DataFrame) -> DataFrame:
    """Return diet fact days that are missing from the health fact because they have no label."""
    label_days = filter_valid_dates(labels).select(
        "owner_id", to_date_key(F.col("data")).alias("data_referencia")
    )
    meal_days = diet.groupBy(*DAY_KEY).agg(
        F.count("*").alias("itens"), sum_consumed("caloria").alias("caloria_perdida")
    )
    return meal_days.join(label_days.distinct(), DAY_KEY, "left_anti")
