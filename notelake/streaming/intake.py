"""Streaming aggregation of meal lines into daily calorie and protein totals per owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notelake import tables
from notelake.functions.dates import date_key_to_date
from notelake.operators.facts import (
    sum_consumed,
    build_diet_items,
    sum_exercise_calories,
)
from notelake.operators.labels import filter_valid_dates
from notelake.operators.meals import enrich_meals, filter_done
from notelake.schemas import DAY_KEY, NOTE_KEY
from notelake.scratch import staged
from notelake.sources.lake import Lake
from notelake.streaming.runner import start_stream

INTAKE_KEY = ["owner_id", "data"]


def daily_intake(items: DataFrame, foods: DataFrame) -> DataFrame:
    """Aggregate items into intake totals per owner and day. All items must have valid dates."""
    return (
        build_diet_items(items, foods)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("itens"),
            F.count_if(F.isnull("caloria")).alias("itens_sem_caloria"),
            sum_consumed("caloria").alias("caloria_consumida"),
            sum_consumed("proteina").alias("proteina_consumida"),
            sum_exercise_calories().alias("caloria_exercicio"),
        )
        .withColumn("data", date_key_to_date(F.col("data_referencia")))
        .drop("data_referencia")
    )


def _accumulate_totals(
    stored: DataFrame, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the days in a batch. Replaying the last batch is a no-op."""
    measures = [name for name in increments.columns if name not in INTAKE_KEY]
    previous = stored.select(
        *INTAKE_KEY, F.struct(*measures, "ultimo_lote").alias("so_far")
    )
    is_replay = F.col("so_far.ultimo_lote") == batch_id
    deltas = {m: F.when(is_replay, 0).otherwise(F.col(m)) for m in measures}
    return (
        increments.join(previous, INTAKE_KEY, "left")
        .withColumns(
            {m: deltas[m] + F.zeroifnull(F.col("so_far")[m]) for m in measures}
        )
        .withColumn("ultimo_lote", F.lit(batch_id))
    )


def stream_daily_intake(
    lake: Lake, meals: DataFrame, foods: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily totals, deduplicating redelivered lines regardless of how late they arrive.

    Streaming state holds only the deduplication keys. Foods are joined per micro-batch, because
    a join inside the stream would be skewed, sending all items of a common food to one task.
    """
    table = lake.table(tables.DAILY_INTAKE)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, lake.spark) as items, staged(
            daily_intake(items, foods)
        ) as increments:
            stored = table.read_keys(increments.select(*INTAKE_KEY))
            table.replace_keys(
                increments, _accumulate_totals(stored, increments, batch_id)
            )

    new_lines = filter_valid_dates(filter_done(meals)).dropDuplicates(
        [*NOTE_KEY, "ordem"]
    )
    return start_stream(
        lake, "daily_intake", enrich_meals(new_lines), apply_batch, interval
    )
