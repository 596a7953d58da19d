"""Entry points for the bronze catalog and the silver and gold models."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.operators import facts
from notelake.operators.foods import METRIC_FACTORS
from notelake.plans import (
    bronze,
    cycle,
    dashboard,
    enrich,
    nutrients,
    refresh,
    warehouse,
)
from notelake.queries import derived
from notelake.queries.dashboards import DETAIL_DAYS
from notelake.reports import curation
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.sources.stored import TableSpec

REFRESH_SINCE = datetime(2026, 9, 1, tzinfo=timezone.utc)


def _create_bronze_reader(lake: Lake, inputs: Inputs) -> warehouse.BronzeReader:
    """Create a bronze reader over `inputs`. Health days are not an input and must be in `lake`."""
    return lambda spec: (
        lake.read(spec) if spec == tables.HEALTH_DAYS else inputs.read(spec.name)
    )


def _build_models(lake: Lake, data_dir: str, *models: TableSpec) -> DataFrame:
    warehouse.build_warehouse(
        lake, models, _create_bronze_reader(lake, Inputs(lake.spark, data_dir))
    )
    return lake.read(models[-1])


def _create_lake_with_facts(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the input food dimension and both fact tables."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    lake.replace_all(
        {
            tables.FOODS: inputs.read("d_alimento"),
            tables.HEALTH_DAYS: derived.health_days(inputs),
        }
    )
    _build_models(lake, data_dir, tables.DIET_FACT, tables.HEALTH_FACT)
    return lake


def _fill_foods(lake: Lake, inputs: Inputs) -> None:
    nutrients.fill_foods(
        lake, *map(inputs.read, ("respostas_estimativa", "revisoes_alimento"))
    )


def _build_incremental_model(
    spark: SparkSession, data_dir: str, model: TableSpec
) -> DataFrame:
    lake = Lake.scratch(spark)
    lake.table(model).replace(Inputs(spark, data_dir).read(model.name))
    return _build_models(lake, data_dir, model)


def register_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six bronze tables, register them in the catalog, and count their rows and nulls."""
    inputs = Inputs(spark, data_dir)
    input_tables = {
        s: inputs.read(s.name) for s in tables.BRONZE if s != tables.HEALTH_DAYS
    }
    with Lake.named_scratch(spark) as lake:
        lake.replace_all(
            {**input_tables, tables.HEALTH_DAYS: derived.health_days(inputs)}
        )
        return bronze.register_bronze(lake)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each day's weight and satisfaction labels into string columns."""
    return _build_models(Lake.scratch(spark), data_dir, tables.DAILY_LABELS)


def publish_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote tasks unchanged through silver to gold."""
    return _build_models(
        Lake.scratch(spark), data_dir, tables.SILVER_TASKS, tables.GOLD_TASKS
    )


def food_dimension_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the food dimension with one pending row per food, in its most frequent unit."""
    return _build_models(Lake.scratch(spark), data_dir, tables.FOODS)


def food_dimension_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a pending row per new food to the input dimension, leaving existing rows unchanged."""
    return _build_incremental_model(spark, data_dir, tables.FOODS)


def food_dlq_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dead-letter table with every unit of each food except its most frequent one."""
    return _build_models(Lake.scratch(spark), data_dir, tables.FOOD_DLQ)


def food_dlq_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new unit conflicts to the input dead-letter table, leaving existing rows unchanged."""
    return _build_incremental_model(spark, data_dir, tables.FOOD_DLQ)


def food_dimension_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality checks on the input food dimension and return the failing values."""
    lake = Lake.scratch(spark)
    warehouse.check_foods(lake, Inputs(spark, data_dir).read("d_alimento"))
    return lake.read(tables.FOOD_CHECK_FAILURES)


def diet_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every meal item with its date key, food id and nutrients for the quantity eaten."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    warehouse.store_diet_fact(
        lake, inputs.read(tables.ITEMS.name), inputs.read(tables.FOODS.name)
    )
    return lake.read(tables.DIET_FACT)


def health_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calories in, out and net, gym hours, and protein intake and goal per owner and day."""
    fact = derived.health_fact(Inputs(spark, data_dir))
    return Lake.scratch(spark).materialize(tables.HEALTH_FACT, fact)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models as catalog tables and return their row counts."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.read_checked("notas_atributos")
    profiles = inputs.read_checked("perfis")
    with Lake.named_scratch(spark) as lake:
        run_concurrently(
            spark,
            lambda: cycle.bootstrap_tables(lake, inputs),
            lambda: enrich.store_health_days(lake, labels, profiles, other_labels=()),
        )
        warehouse.build_warehouse(lake, bronze=_create_bronze_reader(lake, inputs))
        return warehouse.summarize_models(lake)


def restate_health_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts, apply estimates and reviews, and return days with a new energy balance."""
    lake = _create_lake_with_facts(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    before = lake.read(tables.HEALTH_FACT)
    _fill_foods(lake, inputs)
    warehouse.restate_facts(lake, _create_bronze_reader(lake, inputs))
    return facts.find_days_with_changed_totals(before, lake.read(tables.HEALTH_FACT))


def notes_to_health_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cycle on the raw notes and return each owner's daily energy balance."""
    with Lake.named_scratch(spark) as lake:
        cycle.run_cycle(lake, Inputs(spark, data_dir))
        return lake.read(tables.HEALTH_FACT)


def refresh_changed_days(
    spark: SparkSession, data_dir: str, since: datetime = REFRESH_SINCE
) -> DataFrame:
    """Run the cycle on data received before `since`, apply the rest, and return changed days."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    cycle.run_cycle(lake, inputs, arrived_before=since)
    before = lake.read(tables.HEALTH_FACT)
    new_versions = inputs.read("notas").filter(F.col("recebido_em") >= F.lit(since))
    refresh.refresh_changed_days(lake, new_versions, inputs)
    return facts.find_changed_days(before, lake.read(tables.HEALTH_FACT))


def publish_diet_dashboard(
    spark: SparkSession, data_dir: str, days: Sequence[int] = DETAIL_DAYS
) -> DataFrame:
    """Apply estimates and reviews, then return the dashboard's daily series from stored facts."""
    lake = _create_lake_with_facts(spark, data_dir)
    _build_models(lake, data_dir, tables.CALENDAR)
    _fill_foods(lake, Inputs(spark, data_dir))
    return dashboard.publish_diet_dashboard(lake, days)


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    approved: Mapping[tuple[str, str], float] = METRIC_FACTORS,
) -> DataFrame:
    """Convert dead-lettered units in both fact tables; return recovered calories per conflict."""
    lake = _create_lake_with_facts(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    lake.table(tables.FOOD_DLQ).replace(inputs.read("dlq_alimento"))
    factors = warehouse.replay_dead_letters(
        lake, _create_bronze_reader(lake, inputs), approved
    )
    items = inputs.read(tables.ITEMS.name)
    foods = lake.read(tables.FOODS)
    return curation.recovered_calories(factors, items, foods)
