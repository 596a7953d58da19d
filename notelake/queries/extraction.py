"""Extract raw notes into bronze tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notelake import tables
from notelake.operators import notes
from notelake.plans import ingest
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.sources.stored import TableSpec

CHANGED_SINCE = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _read_current_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return notes.get_current_notes(Inputs(spark, data_dir).read("notas"))


def _run_extraction(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    lake = Lake.scratch(spark)
    ingest.store_extraction(
        lake, spec, notes.parse_notes(_read_current_notes(spark, data_dir))
    )
    return lake.read(spec)


def note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, non-blank lines of each note's latest version, by section."""
    return notes.split_note_lines(_read_current_notes(spark, data_dir))


def checklist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task and meal lines with checkbox state and errors, including from rejected notes."""
    return notes.validate_checklists(note_lines(spark, data_dir))


def quarantine_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes rejected in full by extraction, with the line the owner needs to fix."""
    return _run_extraction(spark, data_dir, tables.REJECTED_NOTES)


def extract_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the task checklist from each accepted note."""
    return _run_extraction(spark, data_dir, tables.TASKS)


def extract_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the meal and exercise lines from each accepted note."""
    return _run_extraction(spark, data_dir, tables.MEALS)


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labels, such as weight and satisfaction, from each accepted note."""
    return _run_extraction(spark, data_dir, tables.LABELS)


def extract_reflections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the free-text reflection from each accepted note."""
    return _run_extraction(spark, data_dir, tables.REFLECTIONS)


def ingest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all notes into bronze and return each note's acceptance status and row counts."""
    lake = Lake.scratch(spark)
    ingest.ingest_notes(lake, Inputs(spark, data_dir).read_checked("notas"))
    return ingest.note_accounts(lake).drop("modificado_em")


def ingest_changed_notes(
    spark: SparkSession, data_dir: str, since: datetime = CHANGED_SINCE
) -> DataFrame:
    """Ingest versions received before `since`, merge the rest, and return the changes per note."""
    lake = Lake.scratch(spark)
    versions = Inputs(spark, data_dir).read_checked("notas")
    is_recent = F.col("recebido_em") >= F.lit(since)
    ingest.ingest_notes(lake, versions.filter(~is_recent))
    return ingest.ingest_changed_notes(lake, versions.filter(is_recent))
