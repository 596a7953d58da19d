"""Streaming queries, each run to completion against a replay of its input table."""

from pyspark.sql import DataFrame, SparkSession

from notelake import schemas, tables
from notelake.operators.foods import FOOD_KEY, IDENTITY_COLUMNS
from notelake.operators.merge import anti_join_keys
from notelake.plans.ingest import note_accounts
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.streaming import foods, health, intake, notes
from notelake.streaming.runner import replay_as_stream


def stream_ingest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notes into bronze and summarize the ingestion of each note's current version."""
    lake = Lake.scratch(spark)
    versions = replay_as_stream(Inputs(spark, data_dir), "notas")
    notes.stream_ingest_notes(lake, versions).awaitTermination()
    return note_accounts(lake)


def stream_late_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count note versions that arrived more than a day late, per modification date."""
    lake = Lake.scratch(spark)
    versions = replay_as_stream(Inputs(spark, data_dir), "notas")
    notes.stream_late_notes(lake, versions).awaitTermination()
    return lake.table(tables.LATE_ARRIVALS).read_or_empty()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed meal lines into item, calorie and protein totals per owner and day."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    meals = replay_as_stream(inputs, "notas_nutricao")
    intake.stream_daily_intake(
        lake, meals, inputs.read("d_alimento")
    ).awaitTermination()
    return lake.table(tables.DAILY_INTAKE).read_or_empty().drop("ultimo_lote")


def stream_health_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily health records with each micro-batch of labels and return them."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    labels = replay_as_stream(inputs, "notas_atributos")
    health.stream_health_days(lake, labels, inputs.read("perfis")).awaitTermination()
    return (
        lake.table(tables.LIVE_HEALTH_DAYS)
        .read_or_empty()
        .select(*schemas.HEALTH_DAYS.names)
    )


def stream_new_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods that the meal item stream appends to the input food dimension."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    existing_foods = lake.materialize(tables.FOODS, inputs.read("d_alimento"))
    foods.stream_new_foods(
        lake, replay_as_stream(inputs, tables.ITEMS.name)
    ).awaitTermination()
    new_foods = anti_join_keys(
        lake.read(tables.FOODS), existing_foods.select(*FOOD_KEY)
    )
    return new_foods.select(*IDENTITY_COLUMNS, "status")


def stream_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units in streamed meal items and pair each food's minority units with its top unit."""
    lake = Lake.scratch(spark)
    items = replay_as_stream(Inputs(spark, data_dir), tables.ITEMS.name)
    foods.stream_unit_conflicts(lake, items).awaitTermination()
    return lake.table(tables.UNIT_CONFLICTS).read_or_empty()


def stream_apply_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply estimates from streamed model replies to the input food dimension and return it."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    lake.table(tables.FOODS).replace(inputs.read("d_alimento").distinct())
    replies = replay_as_stream(inputs, "respostas_estimativa")
    foods.stream_apply_estimates(lake, replies).awaitTermination()
    return lake.read(tables.FOODS)
