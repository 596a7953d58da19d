"""Incremental refresh: propagate new, edited and late-arriving notes through all layers.

The unit of work is an owner-day. Days with changed notes are marked stale before any other write
and cleared after the last one. Each step overwrites whole days, so the next run completes an
interrupted one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import schemas, tables
from notelake.concurrency import run_concurrently
from notelake.operators import facts
from notelake.operators.health import enrich_health
from notelake.operators.labels import (
    collect_distinct_labels,
    pivot_fixed,
    filter_invalid_dates,
)
from notelake.operators.meals import enrich_meals
from notelake.operators.merge import semi_join_keys, anti_join_keys
from notelake.plans import cycle, ingest, nutrients, warehouse
from notelake.schemas import DAY_KEY
from notelake.scratch import staged
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake


def _refresh_health_days(lake: Lake, owners: DataFrame, profiles: DataFrame) -> None:
    """Recompute the given owners' full history, since a weight reading fills neighbouring days.

    Adding or removing a label changes the schema, so the table is then rewritten with the other
    owners' rows carried over.
    """
    table = lake.table(tables.HEALTH_DAYS)
    labels = lake.table(tables.LABELS)
    days = enrich_health(
        labels.read_keys(owners), profiles, collect_distinct_labels(labels.read())
    )
    if days.columns == table.schema().names:
        table.write_differences(table.read_keys(owners), days)
    else:
        unaffected = anti_join_keys(table.read(), owners, few=True)
        table.replace(
            days.unionByName(unaffected, allowMissingColumns=True).select(*days.columns)
        )


def _refresh_enriched(lake: Lake, days: DataFrame, profiles: DataFrame) -> None:
    """Refresh the tables that depend only on the extracted tables."""
    tasks, meals, labels = (
        lake.table(spec).read_keys(days)
        for spec in (tables.TASKS, tables.MEALS, tables.LABELS)
    )
    updates = {
        # Rebalance: new lines share the latest month's file, so a single task would read them all.
        tables.ITEMS: enrich_meals(meals.hint("rebalance")),
        tables.DAILY_LABELS: pivot_fixed(labels),
        tables.UNDATED_LABELS: filter_invalid_dates(labels),
        tables.SILVER_TASKS: tasks,
        tables.GOLD_TASKS: tasks,
    }
    run_concurrently(
        lake.spark,
        partial(_refresh_health_days, lake, days.select("owner_id"), profiles),
        *(
            partial(lake.table(spec).replace_keys, days, df)
            for spec, df in updates.items()
        ),
    )


def _refresh_facts(lake: Lake, days: DataFrame) -> None:
    """Refresh both fact tables for the given days and any days that reference a changed food."""
    items, diet, health = map(
        lake.table, (tables.ITEMS, tables.DIET_FACT, tables.HEALTH_FACT)
    )
    foods = warehouse.read_foods_with_factors(lake)
    changed_foods = facts.find_changed_foods(lake.read(tables.FOODS_IN_FACTS), foods)
    affected_days = items.read_keys(changed_foods).select(*DAY_KEY).unionByName(days)
    with staged(facts.with_date_key(affected_days).distinct()) as keys:
        owners = keys.select("owner_id")
        # Join on the date key, since differently formatted dates can map to the same key.
        affected_items = semi_join_keys(
            facts.with_date_key(items.read_keys(owners)), keys
        )
        with staged(affected_items.to(schemas.ITEMS).hint("rebalance")) as staged_items:
            used_foods = semi_join_keys(
                foods, staged_items.select(F.col("alimento").alias("nome_alimento"))
            )
            diet.replace_keys(keys, facts.build_diet_items(staged_items, used_foods))
        health_days = lake.table(tables.HEALTH_DAYS).read_keys(owners)
        health_fact = facts.health_fact(
            health_days, diet.read_keys(owners, hidden=True)
        )
        health.write_differences(health.read_keys(owners), health_fact)
    lake.table(tables.FOODS_IN_FACTS).replace(foods)


def refresh_changed_days(lake: Lake, versions: DataFrame, inputs: Inputs) -> None:
    """Incrementally apply new note `versions` to a lake already populated by a full cycle.

    The result matches a full cycle over all notes. `inputs` may provide profiles, replies and
    reviews; profile changes are applied only to owners with changed notes.
    """
    if not lake.table(tables.HEALTH_FACT).exists():
        raise FileNotFoundError(
            f"{lake.root} has no facts to refresh; run the cycle first"
        )
    stale_days_table = lake.table(tables.STALE_DAYS)
    ingest.merge_notes(lake, versions, mark_stale=True)
    days = stale_days_table.read_or_empty()
    _refresh_enriched(lake, days, inputs.read_optional("perfis"))
    warehouse.build_warehouse(lake, cycle.INCREMENTAL_MODELS)
    replies = nutrients.with_stored_replies(
        lake, inputs.read_optional("respostas_estimativa")
    )
    nutrients.fill_foods(lake, replies, inputs.read_optional("revisoes_alimento"))
    unkeyed_items = facts.filter_unkeyed_items(lake.table(tables.ITEMS).read_keys(days))
    run_concurrently(
        lake.spark,
        lambda: _refresh_facts(lake, days),
        lambda: lake.table(tables.UNDATED_ITEMS).replace_keys(days, unkeyed_items),
        lambda: warehouse.check_foods(lake, lake.read(tables.FOODS)),
    )
    stale_days_table.replace(days.limit(0))
