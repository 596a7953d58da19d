"""Ingestion jobs that extract notes into the four bronze tables and the quarantine table."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.operators import notes
from notelake.operators.merge import semi_join_keys, anti_join_keys
from notelake.schemas import DAY_KEY, NOTE_KEY
from notelake.scratch import staged
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.sources.note_folders import (
    files_to_notes,
    scan_note_files,
    find_unreadable_files,
)
from notelake.sources.stored import TableSpec

log = logging.getLogger(__name__)

# Maps each target table to the function that extracts its rows from the parsed notes.
EXTRACTIONS = {
    tables.TASKS: notes.extract_tasks,
    tables.MEALS: notes.extract_meals,
    tables.LABELS: notes.extract_attributes,
    tables.REFLECTIONS: notes.extract_reflections,
    tables.REJECTED_NOTES: notes.quarantine_notes,
}
# The four snapshot tables, keyed by the name of their per-note row count column.
SNAPSHOTS = {
    "n_tarefas": tables.TASKS,
    "n_nutricao": tables.MEALS,
    "n_atributos": tables.LABELS,
    "n_introspeccao": tables.REFLECTIONS,
}


def load_note_files(lake: Lake, root: str, owner_id: int | None = None) -> DataFrame:
    """Load the Markdown files under `root` into the notes table in one scan, and return the table.

    Files that are not UTF-8 or have no owner are quarantined. Non-UTF-8 files also stay in the
    notes table with null text, so that extraction reports them to their owner.
    """
    with staged(scan_note_files(lake.spark, root, owner_id)) as files:
        lake.replace_all(
            {
                tables.NOTES: files_to_notes(files),
                tables.UNREADABLE_FILES: find_unreadable_files(files),
            }
        )
    return lake.read(tables.NOTES)


def read_notes(
    lake: Lake,
    inputs: Inputs,
    note_folders: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """Read note versions from `note_folders` if given, otherwise from the `notas` table."""
    if note_folders:
        return load_note_files(lake, note_folders, owner_id)
    return inputs.read_checked("notas")


def store_extraction(lake: Lake, spec: TableSpec, parsed: DataFrame) -> bool:
    """Overwrite one extracted table and return whether it was written.

    A snapshot is not overwritten with an empty result, since a missing mount is more likely than
    every note having been deleted. The quarantine table can legitimately become empty.
    """
    rows = EXTRACTIONS[spec](parsed)
    return lake.table(spec).replace(rows, skip_empty=spec in SNAPSHOTS.values())


def _read_note_keys(lake: Lake, specs: Iterable[TableSpec]) -> DataFrame:
    keys = (lake.table(spec).read_or_empty().select(*NOTE_KEY) for spec in specs)
    return reduce(DataFrame.unionByName, keys)


def _record_versions(
    lake: Lake, parsed: DataFrame, retained_specs: list[TableSpec]
) -> None:
    """Record note versions, keeping entries for retained snapshots so old versions don't look new."""
    version_table = lake.table(tables.NOTE_VERSIONS)
    versions = parsed.select(*version_table.spec.schema.names)
    if retained_specs:
        missing_notes = anti_join_keys(
            version_table.read_or_empty(), parsed.select(*NOTE_KEY)
        )
        versions = versions.unionByName(
            semi_join_keys(missing_notes, _read_note_keys(lake, retained_specs))
        )
    version_table.replace(versions)


def ingest_notes(lake: Lake, versions: DataFrame) -> dict[str, int]:
    """Run a full extraction of all notes and return the number of rows written to each table."""

    def write_table(spec: TableSpec) -> int:
        return lake.read(spec).count() if store_extraction(lake, spec, parsed) else 0

    with staged(notes.parse_notes(notes.get_current_notes(versions))) as parsed:
        counts = run_concurrently(
            lake.spark, *(partial(write_table, spec) for spec in EXTRACTIONS)
        )
        retained_specs = [
            s
            for s, count in zip(EXTRACTIONS, counts)
            if s in SNAPSHOTS.values() and not count
        ]
        _record_versions(lake, parsed, retained_specs)
    rows_written = dict(zip(map(str, EXTRACTIONS), counts))
    log.info("rows written: %s", rows_written)
    return rows_written


def _classify_incoming_notes(lake: Lake, versions: DataFrame) -> DataFrame:
    """Return each note's latest incoming version, classified in `acao` as new, edited or ignored."""
    stored = lake.table(tables.NOTE_VERSIONS).read_keys(versions.select(*NOTE_KEY))
    action = (
        F.when(F.col("in_force").isNull(), "nova")
        .when(F.col("modificado_em") > F.col("in_force"), "editada")
        .otherwise("ignorada")
    )
    return (
        notes.get_current_notes(versions)
        .join(stored.withColumnRenamed("modificado_em", "in_force"), NOTE_KEY, "left")
        .withColumn("acao", action)
    )


def _merge_incoming_notes(
    lake: Lake, incoming: DataFrame, mark_stale: bool = False
) -> None:
    changed_notes = incoming.filter(F.col("acao") != "ignorada")
    with staged(notes.parse_notes(changed_notes), lake.spark) as parsed:
        if parsed.isEmpty():
            return
        keys = parsed.select(*NOTE_KEY)
        if mark_stale:
            days = keys.select(
                "owner_id", notes.extract_note_date(F.col("nome_arquivo"))
            ).toDF(*DAY_KEY)
            lake.table(tables.STALE_DAYS).append_new(days.distinct(), DAY_KEY)
        merge_jobs = (
            partial(lake.table(spec).replace_keys, keys, extract(parsed))
            for spec, extract in EXTRACTIONS.items()
        )
        run_concurrently(lake.spark, *merge_jobs)
        # Record versions last, so that after an interruption they still look new and are merged again.
        lake.table(tables.NOTE_VERSIONS).replace_keys(keys, parsed)


def merge_notes(lake: Lake, versions: DataFrame, mark_stale: bool = False) -> None:
    """Incrementally merge the given versions, each replacing all rows of an older stored version.

    With `mark_stale`, the affected days are first flagged for downstream reprocessing.
    """
    _merge_incoming_notes(lake, _classify_incoming_notes(lake, versions), mark_stale)


def _with_row_counts(
    note_records: DataFrame, tables_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column per entry in `tables_by_column` with each note's row count in that table."""
    tagged = (
        rows.select(*NOTE_KEY, F.lit(name).alias("tag"))
        for name, rows in tables_by_column.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*NOTE_KEY)
        .agg(
            *(F.count_if(F.col("tag") == name).alias(name) for name in tables_by_column)
        )
    )
    joined = note_records.join(counts, NOTE_KEY, "left")
    return joined.withColumns({name: F.zeroifnull(name) for name in tables_by_column})


def ingest_changed_notes(lake: Lake, versions: DataFrame) -> DataFrame:
    """Merge as in `merge_notes`, and return each note's action and row counts before and after."""
    incoming = _classify_incoming_notes(lake, versions)
    keys_before = _read_note_keys(lake, SNAPSHOTS.values())
    _merge_incoming_notes(lake, incoming)
    tables_by_column = {
        "linhas_antes": keys_before,
        "linhas_depois": _read_note_keys(lake, SNAPSHOTS.values()),
    }
    return _with_row_counts(incoming.select(*NOTE_KEY, "acao"), tables_by_column)


def note_accounts(lake: Lake) -> DataFrame:
    """Return each note's current version, acceptance status and row count per snapshot."""
    specs = {**SNAPSHOTS, "rejections": tables.REJECTED_NOTES}
    tables_by_column = {
        name: lake.table(spec).read_or_empty() for name, spec in specs.items()
    }
    return _with_row_counts(
        lake.table(tables.NOTE_VERSIONS).read_or_empty(), tables_by_column
    ).select(
        *NOTE_KEY,
        "modificado_em",
        notes.extract_note_date(F.col("nome_arquivo")).alias("data_referencia"),
        (F.col("rejections") == 0).alias("aceita"),
        *SNAPSHOTS,
    )
