"""Read Markdown notes laid out as `ROOT/OWNER_ID/NAME.md`, with one folder per owner.

Spark's built-in file sources are a poor fit. They keep the full file listing on the driver, which
can't hold billions of small files, and a single subfolder named like `a=b` triggers partition
discovery and hides every other file. Instead, tasks list folders and read files through Arrow
file systems, with a shuffle before each step to distribute large folders across the cluster.
"""

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notelake import schemas
from notelake.functions.text import normalize_line_endings
from notelake.sources.folders import Folder

ENTRY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "caminho": pa.string(),
        "nome_arquivo": pa.string(),
        "is_file": pa.bool_(),
        "micros": pa.int64(),
    }
)
ENTRY_WITH_CONTENT_SCHEMA = ENTRY_SCHEMA.append(pa.field("content", pa.binary()))
FILES_PER_BATCH = 500


def _repartition_paths(df: DataFrame) -> DataFrame:
    """Repartition to a fixed count, as AQE would over-coalesce these small but I/O-heavy rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _list_entries(folders_df: DataFrame, fs: FileSystem) -> DataFrame:
    """List the non-hidden entries directly inside each folder in the `caminho` column.

    Local listings are streamed without modification times, which the read tasks fetch later. For
    object stores and HDFS, Arrow can only return a folder's full listing at once.
    """

    def iter_entries(folder: str) -> Iterator[tuple]:
        if isinstance(fs, LocalFileSystem):
            with os.scandir(folder) as dir_entries:
                yield from (
                    (folder, e.path, e.name, not e.is_dir(), None) for e in dir_entries
                )
        else:
            for e in fs.get_file_info(FileSelector(folder)):
                yield folder, e.path, e.base_name, e.is_file, (e.mtime_ns or 0) // 1000

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["caminho"].to_pylist())
        entries = (entry for path in paths for entry in iter_entries(path))
        while chunk := list(islice(entries, FILES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), ENTRY_SCHEMA)

    entries_df = folders_df.mapInArrow(list_folders, from_arrow_schema(ENTRY_SCHEMA))
    return entries_df.filter(~F.col("nome_arquivo").rlike("^[._]"))


def _with_content(entries_df: DataFrame, fs: FileSystem) -> DataFrame:
    """Read each file into `content`, which is null if it was renamed or deleted after listing."""

    def read_file(entry: dict) -> dict:
        path = entry["caminho"]
        mtime_micros = entry["micros"] or (fs.get_file_info(path).mtime_ns or 0) // 1000
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                return entry | {"micros": mtime_micros, "content": stream.read()}
        except FileNotFoundError:
            return entry

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_PER_BATCH):
                chunk = batch.slice(start, FILES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(read_file, chunk)), ENTRY_WITH_CONTENT_SCHEMA
                )

    return entries_df.mapInArrow(
        read_files, from_arrow_schema(ENTRY_WITH_CONTENT_SCHEMA)
    )


def scan_note_files(
    spark: SparkSession, root: str, owner_id: int | None = None
) -> DataFrame:
    """Read each non-empty `*.md` file directly inside an owner's folder into a single row.

    If `owner_id` is given, `root` is that owner's folder. Names starting with '.' or '_' are
    skipped. Invalid UTF-8 yields a null `text`, and a non-numeric folder name yields a null
    `owner_id`. Files removed between listing and reading are flagged as `vanished`.
    """
    fs, path = Folder(spark, root).for_tasks()
    if fs.get_file_info(path).type != FileType.Directory:
        raise FileNotFoundError(f"{root} is not a folder")
    folders_df = spark.range(1, numPartitions=1).select(F.lit(path).alias("caminho"))
    owner_col = F.lit(owner_id)
    if owner_id is None:
        folders_df = _repartition_paths(
            _list_entries(folders_df, fs).filter(~F.col("is_file")).select("caminho")
        )
        owner_col = F.substring_index("folder", "/", -1)
    is_note = F.col("is_file") & F.col("nome_arquivo").endswith(".md")
    return (
        _with_content(
            _repartition_paths(_list_entries(folders_df, fs).filter(is_note)), fs
        )
        .filter(~F.length("content").eqNullSafe(0))
        .select(
            owner_col.try_cast("long").alias("owner_id"),
            "nome_arquivo",
            F.timestamp_micros("micros").alias("modificado_em"),
            F.current_timestamp().alias("recebido_em"),
            normalize_line_endings(
                F.try_validate_utf8(F.col("content").cast("string"))
            ).alias("text"),
            "caminho",
            F.isnull("content").alias("vanished"),
        )
    )


def files_to_notes(files_df: DataFrame) -> DataFrame:
    """Convert scanned files to the notes schema, dropping missing files and those with no owner."""
    is_note = F.col("owner_id").isNotNull() & ~F.col("vanished")
    return files_df.filter(is_note).select(*schemas.NOTES.names)


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each scanned file that can't be read as a note."""
    reason = (
        F.when(F.col("owner_id").isNull(), "sem_dono")
        .when(F.col("vanished"), "desaparecido")
        .when(F.col("text").isNull(), "utf8_invalido")
        .alias("motivo")
    )
    return files_df.select("caminho", reason).filter(F.col("motivo").isNotNull())
