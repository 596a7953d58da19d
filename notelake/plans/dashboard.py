"""Build both diet dashboard tables from the gold layer only, so their figures are consistent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.reports import diet
from notelake.sources.lake import Lake


def publish_diet_dashboard(lake: Lake, detail_days: Sequence[int]) -> DataFrame:
    """Overwrite the daily series and the items for `detail_days` (yyyyMMdd); return the series."""
    gold_specs = tables.DIET_FACT, tables.HEALTH_FACT, tables.FOODS, tables.CALENDAR
    diet_fact, health_fact, foods, calendar = map(lake.read, gold_specs)
    detail_rows = diet_fact.filter(F.col("data_referencia").isin(list(detail_days)))
    lake.replace_all(
        {
            tables.DASHBOARD_DAYS: diet.daily_series(
                diet_fact, health_fact, foods, calendar
            ),
            tables.DASHBOARD_ITEMS: diet.diet_detail(
                diet.with_food_names(detail_rows, foods)
            ),
        }
    )
    return lake.read(tables.DASHBOARD_DAYS)
