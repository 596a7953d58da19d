"""Derive meal items, health days and task effort from extracted lines and labels."""

from pyspark.sql import DataFrame, SparkSession

from notelake import schemas
from notelake.operators import labels, meals, tasks
from notelake.operators.skew import repartition_scan
from notelake.plans import enrich
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake


def split_meal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split completed meal lines into items and side dishes, traceable to their source line."""
    return meals.split_meal_items(
        repartition_scan(Inputs(spark, data_dir).read("notas_nutricao"))
    )


def enrich_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse meal items into quantity, unit and food, converting household measures and minutes."""
    lines = repartition_scan(Inputs(spark, data_dir).read("notas_nutricao"))
    return enrich.store_items(Lake.scratch(spark), lines)


def enrich_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weight, age, height and basal calories per owner and labelled day."""
    inputs = Inputs(spark, data_dir)
    health_days = enrich.store_health_days(
        Lake.scratch(spark), inputs.read("notas_atributos"), inputs.read("perfis")
    )
    return health_days.select(*schemas.HEALTH_DAYS.names)


def enrich_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store meal items and health days, and count records and missing data per owner."""
    table_names = ("notas_nutricao", "notas_atributos", "perfis")
    lines, day_labels, profiles = map(Inputs(spark, data_dir).read_checked, table_names)
    return enrich.enrich_notes(
        Lake.scratch(spark), repartition_scan(lines), day_labels, profiles
    )


def pivot_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the labels into a stored wide table and profile the label columns."""
    day_labels = Inputs(spark, data_dir).read("notas_atributos")
    return labels.profile_labels(
        enrich.store_wide_labels(Lake.scratch(spark), day_labels)
    )


def task_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's trailing plus signs into an effort level from 1 to 3."""
    return tasks.parse_task_effort(Inputs(spark, data_dir).read("notas_tarefas"))
