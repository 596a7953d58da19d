"""The warehouse job: eight silver and gold models built from bronze."""

import logging
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.operators import facts, quality
from notelake.operators.calendar import calendar_dimension
from notelake.operators.foods import (
    CONFLICT_KEY,
    FOOD_KEY,
    METRIC_FACTORS,
    resolve_conversion_factors,
    build_food_dimension,
    food_dlq,
    count_units,
    with_converted_units,
)
from notelake.operators.labels import pivot_fixed
from notelake.reports.curation import suggest_unit_factors
from notelake.scratch import staged
from notelake.sources.lake import Lake
from notelake.sources.stored import TableSpec

log = logging.getLogger(__name__)

# Callback that the models use to read bronze tables.
BronzeReader = Callable[[TableSpec], DataFrame]


def append_new_foods(
    lake: Lake, items: DataFrame, summary: DataFrame | None = None
) -> None:
    """Append new foods to the dimension. Existing foods keep their unit and nutrients.

    Here and below, passing a `summary` from `facts.summarize_items` avoids a scan of the items.
    """
    counts = (
        count_units(items)
        if summary is None
        else facts.unit_counts_from_summary(summary)
    )
    lake.table(tables.FOODS).append_new(build_food_dimension(counts), FOOD_KEY)


def append_food_dlq(
    lake: Lake, items: DataFrame, summary: DataFrame | None = None
) -> None:
    """Append new unit conflicts to the dead-letter table."""
    counts = (
        count_units(items)
        if summary is None
        else facts.unit_counts_from_summary(summary)
    )
    lake.table(tables.FOOD_DLQ).append_new(food_dlq(counts), CONFLICT_KEY)


def read_foods_with_factors(lake: Lake) -> DataFrame:
    """Read the food dimension with any unit conversions stored by `replay_dead_letters`."""
    factors = lake.table(tables.UNIT_FACTORS).read_or_empty()
    return with_converted_units(lake.read(tables.FOODS), factors)


def store_diet_fact(
    lake: Lake, items: DataFrame, foods: DataFrame, summary: DataFrame | None = None
) -> None:
    """Rebuild the diet fact table, quarantining items without a valid date key."""
    if summary is None:
        counts = None
        unkeyed = facts.filter_unkeyed_items(items)
    else:
        counts = facts.unit_counts_from_summary(summary)
        unkeyed = facts.unkeyed_items_from_summary(summary)
    fact = facts.build_diet_items(items, foods, counts)
    lake.replace_all({tables.DIET_FACT: fact, tables.UNDATED_ITEMS: unkeyed})


class _WarehouseBuilder(NamedTuple):
    """Shared context for one warehouse run, with a build method for each model."""

    lake: Lake
    bronze: BronzeReader
    summary: DataFrame | None

    def day_labels(self) -> None:
        self.lake.table(tables.DAILY_LABELS).replace(
            pivot_fixed(self.bronze(tables.LABELS))
        )

    def silver_tasks(self) -> None:
        self.lake.table(tables.SILVER_TASKS).replace(self.bronze(tables.TASKS))

    def food_dlq(self) -> None:
        append_food_dlq(self.lake, self.bronze(tables.ITEMS), self.summary)

    def calendar(self) -> None:
        self.lake.table(tables.CALENDAR).replace(calendar_dimension(self.lake.spark))

    def foods(self) -> None:
        append_new_foods(self.lake, self.bronze(tables.ITEMS), self.summary)

    def gold_tasks(self) -> None:
        self.lake.table(tables.GOLD_TASKS).replace(self.lake.read(tables.SILVER_TASKS))

    def diet_fact(self) -> None:
        foods = read_foods_with_factors(self.lake)
        store_diet_fact(self.lake, self.bronze(tables.ITEMS), foods, self.summary)
        self.lake.table(tables.FOODS_IN_FACTS).replace(foods)

    def health_fact(self) -> None:
        days = self.bronze(tables.HEALTH_DAYS)
        diet = self.lake.table(tables.DIET_FACT)
        self.lake.table(tables.HEALTH_FACT).replace(
            facts.health_fact(days, diet.read(hidden=True))
        )


# Steps are in dependency order: a model reads only bronze and models from earlier steps.
BUILD_STEPS = (
    {
        tables.DAILY_LABELS: _WarehouseBuilder.day_labels,
        tables.SILVER_TASKS: _WarehouseBuilder.silver_tasks,
        tables.FOOD_DLQ: _WarehouseBuilder.food_dlq,
        tables.CALENDAR: _WarehouseBuilder.calendar,
        tables.FOODS: _WarehouseBuilder.foods,
    },
    {
        tables.GOLD_TASKS: _WarehouseBuilder.gold_tasks,
        tables.DIET_FACT: _WarehouseBuilder.diet_fact,
    },
    {tables.HEALTH_FACT: _WarehouseBuilder.health_fact},
)
MODELS = tuple(spec for step in BUILD_STEPS for spec in step)
ITEM_DEPENDENT_MODELS = (tables.FOODS, tables.FOOD_DLQ, tables.DIET_FACT)


def build_warehouse(
    lake: Lake,
    models: Collection[TableSpec] = MODELS,
    bronze: BronzeReader | None = None,
    summary: DataFrame | None = None,
) -> None:
    """Build the given models from the lake's bronze tables, or from the `bronze` reader if given.

    If a model fails, its existing table is preserved and later steps do not run. Models that
    depend on the meal items share one item `summary`.
    """
    unknown = [str(spec) for spec in models if spec not in MODELS]
    if unknown:
        raise ValueError(f"no such models: {', '.join(unknown)}")
    bronze = bronze or lake.read
    with ExitStack() as stack:
        if (
            summary is None
            and sum(spec in models for spec in ITEM_DEPENDENT_MODELS) > 1
        ):
            summary = stack.enter_context(
                staged(facts.summarize_items(bronze(tables.ITEMS)))
            )
        builder = _WarehouseBuilder(lake, bronze, summary)
        for step in BUILD_STEPS:
            selected = [spec for spec in step if spec in models]
            run_concurrently(
                lake.spark, *(partial(step[spec], builder) for spec in selected)
            )
            for spec in selected:
                log.info("built %s", spec)


def summarize_models(lake: Lake, models: Collection[TableSpec] = MODELS) -> DataFrame:
    """Count the total rows and the rows without nulls in each stored model."""
    counts = (
        quality.compute_completeness(lake.read(spec)).select(
            F.lit(spec.layer).alias("camada"), F.lit(spec.name).alias("tabela"), "*"
        )
        for spec in models
    )
    return reduce(DataFrame.unionByName, counts)


def _filter_by_months(df: DataFrame, months: list[int]) -> DataFrame:
    return facts.filter_by_date_key(
        df, lambda date_key: tables.month_of_key(date_key).isin(months)
    )


def restate_facts(lake: Lake, bronze: BronzeReader | None = None) -> list[int]:
    """Restate both fact tables from the current food dimension and return the rebuilt months.

    Only months that reference a changed food are rebuilt. These are usually the latest months,
    since most estimates are for new foods.
    """
    bronze = bronze or lake.read
    diet_table = lake.table(tables.DIET_FACT)
    health_table = lake.table(tables.HEALTH_FACT)
    foods = read_foods_with_factors(lake)
    items = bronze(tables.ITEMS)
    affected_days = facts.find_affected_days(
        items, lake.read(tables.FOODS_IN_FACTS), foods
    )
    months = diet_table.months_of(affected_days)
    if months:
        items = _filter_by_months(items, months)
        days = _filter_by_months(bronze(tables.HEALTH_DAYS), months)
        diet_table.replace_months(months, facts.build_diet_items(items, foods))
        diet = diet_table.read_months(months, hidden=True)
        health_table.replace_months(months, facts.health_fact(days, diet))
        # Write the snapshot last, so a retry after an interruption restates these foods again.
        lake.table(tables.FOODS_IN_FACTS).replace(foods)
    log.info("restated the months %s", months)
    return months


def replay_dead_letters(
    lake: Lake,
    bronze: BronzeReader | None = None,
    approved: Mapping[tuple[str, str], float] = METRIC_FACTORS,
) -> DataFrame:
    """Backfill nutrients for dead-lettered unit conflicts and return each conflict's factor.

    The conversion factors are stored and both fact tables restated; later builds also apply them.
    Source items are never modified, so a quantity cannot be converted twice.
    """
    bronze = bronze or lake.read
    foods = lake.read(tables.FOODS)
    suggested = suggest_unit_factors(bronze(tables.ITEMS), foods)
    with staged(
        resolve_conversion_factors(
            lake.read(tables.FOOD_DLQ), foods, suggested, approved
        )
    ) as factors:
        unresolved = factors.filter(F.isnull("fator"))
        lake.replace_all(
            {tables.UNIT_FACTORS: factors.dropna(), tables.OPEN_CONFLICTS: unresolved}
        )
    restate_facts(lake, bronze)
    return lake.read(tables.UNIT_FACTORS).union(lake.read(tables.OPEN_CONFLICTS))


def check_foods(lake: Lake, foods: DataFrame) -> dict[quality.Check, int]:
    """Run the food dimension checks, store failures, and return the failed row count per check."""
    checks = quality.FOOD_DIMENSION_CHECKS
    failures = lake.materialize(
        tables.FOOD_CHECK_FAILURES, quality.find_check_failures(foods, checks)
    )
    failure_counts = quality.count_failed_rows(failures, checks)
    for check, row_count in failure_counts.items():
        if row_count:
            log.warning("%s: FAIL, %d rows", check, row_count)
        else:
            log.info("%s: PASS", check)
    return failure_counts
