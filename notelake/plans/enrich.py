"""Independent enrichment jobs: meal lines to items, and labels to daily health records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.operators.health import enrich_health
from notelake.operators.labels import (
    collect_distinct_labels,
    pivot_dynamic,
    filter_invalid_dates,
)
from notelake.operators.meals import enrich_meals
from notelake.sources.lake import Lake


def store_items(lake: Lake, meals: DataFrame) -> DataFrame:
    """Overwrite and return the item snapshot, even if the result is empty."""
    return lake.materialize(tables.ITEMS, enrich_meals(meals))


def store_wide_labels(lake: Lake, labels: DataFrame) -> DataFrame:
    """Overwrite and return the pivoted table: one row per owner and day, one column per label."""
    return lake.materialize(
        tables.WIDE_LABELS, pivot_dynamic(labels, collect_distinct_labels(labels))
    )


def store_health_days(
    lake: Lake,
    labels: DataFrame,
    profiles: DataFrame,
    other_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite and return the daily health snapshot, even if the result is empty.

    `other_labels` (all labels by default) are kept as string columns. Labels without a valid date
    are quarantined.
    """
    if other_labels is None:
        other_labels = collect_distinct_labels(labels)
    lake.replace_all(
        {
            tables.HEALTH_DAYS: enrich_health(labels, profiles, other_labels),
            tables.UNDATED_LABELS: filter_invalid_dates(labels),
        }
    )
    return lake.read(tables.HEALTH_DAYS)


def enrich_notes(
    lake: Lake, meals: DataFrame, labels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Write both snapshots and return row, null and distinct food counts per owner."""
    items_by_owner = store_items(lake, meals).groupBy("owner_id")
    days_by_owner = store_health_days(lake, labels, profiles).groupBy("owner_id")
    item_stats = items_by_owner.agg(
        F.count("*").alias("n_itens"),
        F.count_if(F.isnull("alimento")).alias("n_sem_alimento"),
        F.count_if(F.isnull("unidade")).alias("n_sem_unidade"),
        F.count_distinct("alimento").alias("n_alimentos"),
    )
    day_stats = days_by_owner.agg(
        F.count("*").alias("n_dias"),
        F.count_if(F.isnull("peso")).alias("n_dias_sem_peso"),
    )
    return item_stats.join(day_stats, "owner_id", "full").fillna(0)
