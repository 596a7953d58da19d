"""Report sources, read from stored lake tables if available or derived lazily from the inputs.

With a derived source, a report computes only the columns and rows that it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.operators import facts
from notelake.operators.health import enrich_health
from notelake.sources.inputs import Inputs


def health_days(inputs: Inputs) -> DataFrame:
    if inputs.has(tables.HEALTH_DAYS.name):
        return inputs.read(tables.HEALTH_DAYS.name)
    return enrich_health(inputs.read("notas_atributos"), inputs.read("perfis"))


def load_diet_items(inputs: Inputs) -> DataFrame:
    if table := inputs.stored(tables.DIET_FACT.name):
        return table.read(hidden=True)
    return facts.build_diet_items(
        inputs.read("notas_nutricao_enriquecida"), inputs.read("d_alimento")
    )


def load_diet_items_for_days(inputs: Inputs, days: Sequence[int]) -> DataFrame:
    """Load diet items for the given yyyyMMdd days, pruning the scan where the layout allows."""

    def is_requested(date_key: Column) -> Column:
        return date_key.isin(list(days))

    if table := inputs.stored(tables.DIET_FACT.name):
        date_keys = F.explode(F.lit(list(days)).cast("array<long>")).alias(
            "data_referencia"
        )
        months = table.months_of(inputs.spark.range(1).select(date_keys))
        return table.read_months(months, hidden=True).filter(
            is_requested(F.col("data_referencia"))
        )
    items = facts.filter_by_date_key(
        inputs.read("notas_nutricao_enriquecida"), is_requested
    )
    return facts.build_diet_items(items, inputs.read("d_alimento"))


def health_fact(inputs: Inputs) -> DataFrame:
    if inputs.has(tables.HEALTH_FACT.name):
        return inputs.read(tables.HEALTH_FACT.name)
    return facts.health_fact(health_days(inputs), load_diet_items(inputs))
