"""Task completion and daily satisfaction reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.dates import to_date_key, week_start
from notelake.functions.numbers import round_measure
from notelake.operators.facts import compute_daily_totals, join_daily_totals
from notelake.operators.labels import filter_valid_dates, parse_satisfaction_score
from notelake.operators.meals import filter_done
from notelake.operators.skew import detect_skewed_keys
from notelake.operators.tasks import parse_task_effort
from notelake.schemas import DAY_KEY, NOTE_KEY

TASK_KEY = [*NOTE_KEY, "ordem"]
TASK_MATCH_KEY = ["owner_id", "categoria", "descricao"]
# Skew threshold: owners with more rows are spread across partitions. It doesn't affect the result.
LARGE_OWNER_ROWS = 25_000


def preview_done_tasks(tasks: DataFrame, count: int = 1000) -> DataFrame:
    """Return up to `count` arbitrary completed tasks, unsorted so that the scan can stop early."""
    return filter_done(tasks).select(*DAY_KEY, "categoria", "descricao").limit(count)


def task_completion(tasks: DataFrame) -> DataFrame:
    """Aggregate task counts, completion rate and completed effort per owner, week and category."""
    group_keys = ["owner_id", "semana", "categoria"]
    completed_effort = F.sum(F.when(F.col("foi_feito"), F.col("quantidade_esforco")))
    return (
        parse_task_effort(filter_valid_dates(tasks))
        .withColumn("semana", week_start(F.col("data")))
        .select(*TASK_KEY, "semana", "categoria", "foi_feito", "quantidade_esforco")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tarefas"),
            F.count_if("foi_feito").alias("feitas"),
            (F.count_if("foi_feito") / F.count("*")).alias("taxa"),
            F.zeroifnull(completed_effort).alias("esforco_feito"),
        )
    )


def _find_open_task_days(entries: DataFrame) -> DataFrame:
    """Return one row per task and day with no `done` entry, along with its next completion date."""
    day = F.col("aberta_em")
    lookahead_window = Window.partitionBy(*TASK_MATCH_KEY).orderBy(
        F.desc(day), F.desc("done")
    )
    next_done_date = F.min(F.when(F.col("done"), day)).over(lookahead_window)
    is_first_row_of_day = ~F.lag(day).over(lookahead_window).eqNullSafe(day)
    return (
        entries.withColumns(
            {"concluida_em": next_done_date, "leads_day": is_first_row_of_day}
        )
        .filter(F.col("leads_day") & ~F.col("done"))
        .drop("done", "leads_day")
        .withColumn("dias", F.datediff("concluida_em", day).cast("long"))
    )


def task_carry_over(tasks: DataFrame) -> DataFrame:
    """Return the next completion date for each day on which a task remained open.

    Individual owners rarely list a task twice a day, so their rows are shuffled once without
    pre-aggregation. Large owners, such as shared folders, may have any number of duplicates and
    are first deduplicated to one row per task and day.
    """
    is_large = detect_skewed_keys(tasks, ["owner_id"], LARGE_OWNER_ROWS).is_large
    entries = parse_task_effort(filter_valid_dates(tasks)).select(
        *TASK_MATCH_KEY,
        F.col("data").alias("aberta_em"),
        F.col("foi_feito").alias("done"),
    )
    small_entries = entries.filter(~is_large).repartition("owner_id")
    large_grouped = entries.filter(is_large).groupBy(*TASK_MATCH_KEY, "aberta_em")
    return _find_open_task_days(small_entries).unionByName(
        _find_open_task_days(large_grouped.agg(F.bool_or("done").alias("done")))
    )


def satisfaction_drivers(
    days: DataFrame, diet: DataFrame, tasks: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate satisfaction with completed tasks, gym hours and calorie intake, per owner."""
    daily_done_counts = (
        filter_valid_dates(filter_done(tasks))
        .select(*TASK_KEY, to_date_key(F.col("data")).alias("data_referencia"))
        .distinct()
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("tarefas_feitas"))
    )
    factors = {
        "tarefas_feitas": F.col("tarefas_feitas").cast("double"),
        "horas_academia": round_measure(F.col("horas_academia")),
        "caloria_consumida": round_measure(F.col("caloria_consumida")),
    }
    # Spark's corr raises an error when a series is constant.
    has_variance = (F.min("score") < F.max("score")) & (F.min("value") < F.max("value"))
    stddev_product = F.stddev_pop("score") * F.stddev_pop("value")
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop("score", "value"), stddev_product)
    )
    return (
        join_daily_totals(days, compute_daily_totals(diet))
        .withColumn("score", parse_satisfaction_score(F.col("satisfacao")))
        .filter(F.col("score").isNotNull())
        .join(daily_done_counts, DAY_KEY, "left")
        .withColumns({name: F.zeroifnull(value) for name, value in factors.items()})
        .unpivot(["owner_id", "score"], list(factors), "fator", "value")
        .groupBy("owner_id", "fator")
        .agg(F.count("*").alias("dias"), F.round(correlation, 8).alias("correlacao"))
        .filter(F.col("dias") >= min_days)
    )
