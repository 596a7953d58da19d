"""Streaming jobs that consume saved note versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notelake import tables
from notelake.functions.dates import MICROS_PER_HOUR, utc_day
from notelake.plans.ingest import merge_notes
from notelake.schemas import NOTE_KEY
from notelake.sources.lake import Lake
from notelake.streaming.runner import start_stream


def stream_ingest_notes(
    lake: Lake, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge the latest version of each note into the four bronze tables and the quarantine.

    The current version is tracked in the lake rather than in streaming state, so this job can
    resume from a batch extraction and vice versa.
    """
    return start_stream(
        lake,
        "ingest_notes",
        versions,
        lambda batch, _: merge_notes(lake, batch),
        interval,
    )


def stream_late_notes(
    lake: Lake,
    versions: DataFrame,
    interval: str | None = None,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Count total and late-arriving note versions per UTC modification date."""
    version_key = [*NOTE_KEY, "modificado_em"]
    delay_micros = F.unix_micros("recebido_em") - F.unix_micros("modificado_em")
    daily_counts = (
        versions.select(*version_key, "recebido_em")
        .dropDuplicates(version_key)
        .groupBy(utc_day(F.col("modificado_em")).alias("dia"))
        .agg(
            F.count("*").alias("versoes"),
            F.count_if(delay_micros > late_after_hours * MICROS_PER_HOUR).alias(
                "atrasadas"
            ),
            F.max("recebido_em").alias("ultima_chegada"),
        )
    )
    # With one row per day, the whole result is small enough to write after every batch.
    table = lake.table(tables.LATE_ARRIVALS)
    return start_stream(
        lake,
        "late_notes",
        daily_counts,
        lambda df, _: table.replace(df),
        interval,
        "complete",
    )
