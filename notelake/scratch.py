"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from notelake.sources.folders import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may lack one."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="notelake-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder in shared scratch space that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), "notelake")
    folder.remove_on_exit()
    return folder


def _write_and_read(
    rows: DataFrame, folder: ManagedFolder, reader: SparkSession
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession), rows.sparkSession
    )


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staged files on exit. `reader` may be a different session."""
    reader = reader or rows.sparkSession
    folder = create_scratch_folder(reader)
    try:
        yield _write_and_read(rows, folder, reader)
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `stage` when partitioning and order must be preserved."""
    root = get_scratch_root(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as each action completes.

    By default, cleanup waits for garbage collection, by which time a chain of staged steps may
    have filled the executors' disks with unused shuffle files.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
