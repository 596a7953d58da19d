"""Helpers for reading landing folders as streams and starting streaming queries."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from notelake.scratch import create_scratch_folder
from notelake.sources.folders import Folder
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake

MAX_FILES_PER_BATCH = 10_000

# State is unbounded without watermarks, so store it on disk unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Recursively read the Parquet files under `path` as a stream, oldest first."""
    # By default Spark skips a file that was written a week before the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)


def replay_as_stream(inputs: Inputs, name: str, num_batches: int = 3) -> DataFrame:
    """Replay an input table in about `num_batches` micro-batches, or more if it has many files.

    Used to backfill streaming tables. The table is read in place where possible. A batch holds at
    least one file, so a table with too few files is first copied into smaller ones. A table whose
    files still contain superseded rows is also copied.
    """
    df = inputs.read(name)
    location = inputs.location(name)
    num_files = len(df._jdf.inputFiles())
    if num_files < num_batches or not location:
        location = f"{create_scratch_folder(inputs.spark).path}/landing"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(location)
        num_files = len(Folder(inputs.spark, location).names())
    files_per_batch = min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH)
    return read_landing(inputs.spark, location, df.schema, files_per_batch)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings that the session has not set.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_stream(
    lake: Lake,
    name: str,
    df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `apply_batch` on each micro-batch of `df`, resuming from the checkpoint called `name`.

    With an `interval` such as '5 minutes' the query keeps running. Without one it stops after
    processing all available data.
    """

    def apply_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id)
        lake.release_superseded()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(df.sparkSession):
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{lake.root}/state/streams/{name}")
            .foreachBatch(apply_and_clean_up)
            .trigger(**trigger)
            .start()
        )
