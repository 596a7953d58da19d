"""Build the food dimension and its dead-letter table (DLQ) of unit conflicts.

Items are aggregated before ranking to avoid skew: even a food that appears in a third of all items
contributes only a few rows to its window partition.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from notelake import schemas
from notelake.functions.columns import map_lookup, with_required_column
from notelake.functions.keys import surrogate_key
from notelake.functions.numbers import number

# Food lifecycle statuses: newly seen, estimated by a model, manually reviewed.
PENDING = "PENDENTE"
ESTIMATED = "ENRIQUECIDO"
REVIEWED = "REVISADO"
# The quantity of each unit that nutrient values refer to.
REFERENCE_QUANTITIES = {
    "unidade": 1,
    "hora": 1,
    "fatia": 1,
    "grama": 100,
    "mililitro": 100,
}
CONFLICT_REASON = "Unidade Alternativa"
# Conversion multipliers, keyed by (source unit, target unit).
METRIC_FACTORS = {
    ("kgrama", "grama"): 1000.0,
    ("grama", "kgrama"): 0.001,
    ("l", "mililitro"): 1000.0,
    ("mililitro", "l"): 0.001,
}

UNIT_COLUMN = "unidade_de_medida"
FOOD_KEY = ["nome_alimento"]
CONFLICT_KEY = ["nome_alimento", "unidade_observada"]
# Columns that identify a food. Estimates and reviews never change them.
IDENTITY_COLUMNS = [
    "id_alimento",
    "nome_alimento",
    "unidade_de_medida",
    "quantidade_referencia",
]


def reference_quantity(unit: Column) -> Column:
    """Return the unit's reference quantity, or null if nutrients can't be scaled by that unit."""
    return map_lookup(unit, REFERENCE_QUANTITIES).cast("long")


def deduplicate_foods_by_name(foods: DataFrame, *columns: str) -> DataFrame:
    """Select the food name and `columns`, dropping duplicates and null names left by manual edits."""
    named_foods = foods.filter(F.col("nome_alimento").isNotNull())
    return named_foods.select("nome_alimento", *columns).distinct()


def count_units(items: DataFrame) -> DataFrame:
    """Count items per food and unit as `quantidade`, including null foods and units."""
    return items.groupBy("alimento", "unidade").agg(F.count("*").alias("quantidade"))


def count_portions(items: DataFrame) -> DataFrame:
    """Return the `count` of each raw `quantidade` per food and unit, with its numeric `amount`."""
    group_columns = ["alimento", "unidade"]
    histogram = (
        items.dropna(subset=group_columns).groupBy(*group_columns, "quantidade").count()
    )
    return with_required_column(histogram, "amount", number(F.col("quantidade")))


def unit_frequency_window() -> WindowSpec:
    """Return a window partitioned by food, ordered by descending count, then unit (nulls last)."""
    return Window.partitionBy("alimento").orderBy(
        F.desc("quantidade"), F.asc_nulls_last("unidade")
    )


def canonical_unit(counts: DataFrame) -> DataFrame:
    """Return the count row for each food's most frequent unit."""
    ranked = counts.withColumn("_rank", F.row_number().over(unit_frequency_window()))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def find_alternative_units(counts: DataFrame) -> DataFrame:
    """Return each food's non-canonical units alongside its canonical (most frequent) unit."""
    ranked = counts.select(
        F.col("alimento").alias("nome_alimento"),
        F.col("unidade").alias("unidade_observada"),
        "quantidade",
        F.first("unidade").over(unit_frequency_window()).alias("unidade_lider"),
        F.first("quantidade").over(unit_frequency_window()).alias("quantidade_lider"),
    )
    return ranked.filter(~F.col("unidade_observada").eqNullSafe(F.col("unidade_lider")))


def build_food_dimension(counts: DataFrame) -> DataFrame:
    """Build one pending dimension row per food, with its canonical unit and null nutrients."""
    foods = canonical_unit(counts).select(
        surrogate_key(F.col("alimento")).alias("id_alimento"),
        F.col("alimento").alias("nome_alimento"),
        F.col("unidade").alias("unidade_de_medida"),
        reference_quantity(F.col("unidade")).alias("quantidade_referencia"),
        F.lit(PENDING).alias("status"),
    )
    missing_fields = (
        field for field in schemas.FOODS if field.name not in foods.columns
    )
    return foods.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def food_dlq(counts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build one DLQ row per food and non-canonical unit. For reporting only: no items are removed."""
    return find_alternative_units(counts).select(
        surrogate_key(*map(F.col, CONFLICT_KEY)).alias("id_alimento_dlq"),
        *CONFLICT_KEY,
        "quantidade",
        F.lit(CONFLICT_REASON).alias("motivo"),
        (F.lit(now) if now else F.current_timestamp()).alias("created_at"),
    )


def resolve_conversion_factors(
    dlq: DataFrame,
    foods: DataFrame,
    suggested: DataFrame,
    approved: Mapping[tuple[str, str], float] = METRIC_FACTORS,
) -> DataFrame:
    """Return each DLQ conflict with its food's stored unit and the `fator` that converts to it.

    A factor `approved` for the unit pair takes precedence over the one `suggested` for the food.
    """
    observed_unit = F.col("unidade_observada")
    stored_unit = F.col(UNIT_COLUMN)
    approved_factors = (
        F.when((observed_unit == a) & (stored_unit == b), float(f))
        for (a, b), f in approved.items()
    )
    return (
        dlq.select(*CONFLICT_KEY)
        .distinct()
        .join(deduplicate_foods_by_name(foods, UNIT_COLUMN), FOOD_KEY, "left")
        .join(suggested.select(*CONFLICT_KEY, "fator"), CONFLICT_KEY, "left")
        .withColumn("fator", F.coalesce(*approved_factors, "fator"))
    )


def with_converted_units(foods: DataFrame, factors: DataFrame) -> DataFrame:
    """Append a dimension row for each convertible unit, with its conversion factor in `fator`."""
    units = factors.select(
        *FOOD_KEY, F.col("unidade_observada").alias(UNIT_COLUMN), "fator"
    )
    return foods.unionByName(
        foods.drop(UNIT_COLUMN).join(units, FOOD_KEY), allowMissingColumns=True
    )
