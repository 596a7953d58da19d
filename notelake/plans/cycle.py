"""End-to-end pipeline from notes to each owner's daily energy balance."""

import logging
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.operators.facts import summarize_items
from notelake.plans import enrich, ingest, nutrients, warehouse
from notelake.scratch import stage
from notelake.sources.folders import Folder
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake

log = logging.getLogger(__name__)

# These models accumulate rows across runs and must be updated before nutrients are populated.
INCREMENTAL_MODELS = (tables.FOODS, tables.FOOD_DLQ)
FULL_REFRESH_MODELS = tuple(
    spec for spec in warehouse.MODELS if spec not in INCREMENTAL_MODELS
)


def bootstrap_tables(lake: Lake, inputs: Inputs) -> None:
    """Seed the food dimension and DLQ from `inputs`, if provided and not already in the lake."""
    seed_jobs = (
        partial(lake.table(spec).create_if_absent, inputs.read_checked(spec.name))
        for spec in INCREMENTAL_MODELS
        if inputs.has(spec.name)
    )
    run_concurrently(lake.spark, *seed_jobs)


def _resume_or_create_run(lake: Lake, last_stage: str) -> Folder:
    """Return the folder for stage completion markers: the latest run's if incomplete, else a new one."""
    runs = Folder(lake.spark, f"{lake.root}/state/runs")
    run_id = max(map(int, runs.names()), default=1)
    if last_stage in Folder(lake.spark, f"{runs.path}/{run_id}").names():
        run_id += 1
    return Folder(lake.spark, f"{runs.path}/{run_id}")


def run_cycle(
    lake: Lake,
    inputs: Inputs,
    note_folders: str | None = None,
    owner_id: int | None = None,
    arrived_before: datetime | None = None,
) -> list[str]:
    """Run the stages in order, each on the previous one's stored output, and return those that ran.

    Notes are read from the Markdown files in `note_folders`, or else the `notas` table of `inputs`.
    If `arrived_before` is set, only notes received before that time are included.

    `inputs` may also provide profiles, replies, reviews, and seed data for the dimension and DLQ.
    An interrupted run resumes at its first incomplete stage. Failed checks are reported, not raised.
    """
    profiles = inputs.read_optional("perfis")
    reviews = inputs.read_optional("revisoes_alimento")
    replies = nutrients.with_stored_replies(
        lake, inputs.read_optional("respostas_estimativa")
    )

    def extract_notes() -> None:
        versions = ingest.read_notes(lake, inputs, note_folders, owner_id)
        if arrived_before:
            versions = versions.filter(F.col("recebido_em") < F.lit(arrived_before))
        ingest.ingest_notes(lake, versions)

    @cache
    def get_item_summary() -> DataFrame:
        return stage(summarize_items(lake.read(tables.ITEMS)))

    stages = {
        "extract": [extract_notes, lambda: bootstrap_tables(lake, inputs)],
        "enrich": [
            lambda: enrich.store_items(lake, lake.read(tables.MEALS)),
            lambda: enrich.store_health_days(lake, lake.read(tables.LABELS), profiles),
        ],
        "extend_foods": [
            lambda: warehouse.build_warehouse(
                lake, INCREMENTAL_MODELS, summary=get_item_summary()
            )
        ],
        "fill_foods": [lambda: nutrients.fill_foods(lake, replies, reviews)],
        "publish": [
            lambda: warehouse.build_warehouse(
                lake, FULL_REFRESH_MODELS, summary=get_item_summary()
            ),
            lambda: warehouse.check_foods(lake, lake.read(tables.FOODS)),
        ],
    }
    run_folder = _resume_or_create_run(lake, last_stage=list(stages)[-1])
    completed_stages = run_folder.names()
    pending_stages = [name for name in stages if name not in completed_stages]
    for name in pending_stages:
        log.info("stage %s", name)
        run_concurrently(lake.spark, *stages[name])
        run_folder.create_text(name)
    return pending_stages
