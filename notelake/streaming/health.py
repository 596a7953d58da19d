"""Derive imputed weights and basal calories from the label stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.functions.dates import date_key_to_date
from notelake.operators.health import derive_health
from notelake.operators.labels import (
    filter_valid_dates,
    pivot_fixed,
    filter_invalid_dates,
)
from notelake.schemas import NOTE_KEY
from notelake.scratch import staged
from notelake.sources.lake import Lake
from notelake.streaming.runner import start_stream


def _compute_changed_days(
    stored_df: DataFrame, labels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the daily health rows added or changed by `labels`, given their owners' stored rows.

    Stored rows retain the raw recorded weight, so each owner's series can be re-imputed without
    the labels from earlier batches. Taking the maximum string value per day is order-independent
    and idempotent.
    """
    row_struct = F.struct(*stored_df.columns)
    history_df = stored_df.select(
        "owner_id",
        date_key_to_date(F.col("data_referencia").cast("long")).alias("data"),
        F.col("peso_anotado").alias("peso"),
        "satisfacao",
        row_struct.alias("before"),
    )
    return (
        filter_valid_dates(pivot_fixed(labels))
        .unionByName(history_df, allowMissingColumns=True)
        .groupBy("owner_id", "data")
        .agg(*(F.max(name).alias(name) for name in ("peso", "satisfacao", "before")))
        .withColumn("peso_anotado", F.col("peso"))
        .transform(derive_health, profiles)
        .filter(~row_struct.eqNullSafe(F.col("before")))
        .select(*stored_df.columns)
    )


def stream_health_days(
    lake: Lake, labels: DataFrame, profiles: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily health table, recomputing the days around late-arriving readings."""
    health_table = lake.table(tables.LIVE_HEALTH_DAYS)
    quarantine_table = lake.table(tables.UNDATED_LABELS)

    def upsert_health_days(batch_df: DataFrame) -> None:
        stored_df = health_table.read_keys(batch_df.select("owner_id"))
        with staged(
            _compute_changed_days(stored_df, batch_df, profiles), lake.spark
        ) as changes_df:
            health_table.replace_keys(changes_df, changes_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: upsert_health_days(batch_df),
            lambda: quarantine_table.append_new(
                filter_invalid_dates(batch_df).distinct(), [*NOTE_KEY, "tipo"]
            ),
        )

    return start_stream(lake, "health_days", labels, process_batch, interval)
