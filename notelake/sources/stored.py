"""Atomic, versioned writes to plain Parquet tables.

Overwriting a Parquet folder deletes it first, so an interrupted write loses the table, and a merge
can't write to the folder it reads. Instead, every write goes to a new folder and is committed by
creating a numbered manifest that lists the folders that make up the table::

    gold/d_alimento/v1-9f2c.../rows/part-*.parquet
    gold/d_alimento/v2-41ab.../rows/part-*.parquet
    gold/d_alimento/_published/0000000002

Readers therefore always see a consistent snapshot. Each table supports only one writer at a
time.

Merges use merge-on-read: they append the new rows and write the replaced keys as tombstones under
`replaced`. Reads exclude superseded rows with an anti join until `compact` rewrites the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from notelake import schemas
from notelake.concurrency import run_concurrently
from notelake.operators import merge
from notelake.scratch import staged
from notelake.sources.catalog import register_external, register_view
from notelake.sources.folders import Folder, ManagedFolder

MONTH, VERSION = "month", "_version"
ROWS, REPLACED = "rows", "replaced"
# Every append adds a folder; above this limit, the appended folders are compacted into one.
MAX_APPENDED_FOLDERS = 32


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    If `schema` is omitted, it is inferred from the stored data. `month` builds the yyyyMM
    partition expression; each partition can be read or overwritten independently. `key` is the
    merge key. `hidden` columns are stored alongside the declared ones but read only on request.
    For unpartitioned tables, `sorted_by` sorts rows within each file, which needs no shuffle and
    lets filters skip Parquet pages.
    """

    layer: str
    name: str
    schema: StructType | None = None
    month: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()
    hidden: tuple[StructField, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]


class StoredTable:
    """A versioned table at `path`. If `catalog_name` is set, every write updates the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.catalog_name = catalog_name
        self._published = Folder(spark, f"{path}/_published")
        self._written: list[ManagedFolder] = []

    def exists(self) -> bool:
        return self._current().number > 0

    def schema(self) -> StructType:
        """Return the declared schema, or infer it from the stored data."""
        if self.spec.schema:
            return self.spec.schema
        return self._scan(self._current().folders[:1], None).drop(VERSION).schema

    def read(self, *, hidden: bool = False) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't change the result."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"{self.spec} has not been written to {self.path}")
        return self._rows(current.folders, hidden=hidden)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if unwritten."""
        return self._rows(self._current().folders)

    def read_keys(self, keys_df: DataFrame, *, hidden: bool = False) -> DataFrame:
        """Read the rows matching `keys_df`, pruning month partitions if it holds the full key."""
        folders = self._current().folders
        if folders and self.spec.month and set(keys_df.columns) == set(self.spec.key):
            folders = _filter_folders_by_month(
                folders, self.months_of(keys_df)
            ) + _filter_replaced_key_folders(folders)
        return self._rows(folders, keys_df, hidden)

    def read_months(self, months: Sequence[int], *, hidden: bool = False) -> DataFrame:
        folders = self._current().folders
        return self._rows(
            _filter_folders_by_month(folders, months)
            + _filter_replaced_key_folders(folders),
            hidden=hidden,
        )

    def months_of(self, df: DataFrame) -> list[int]:
        """Collect the month partitions of `df`. The result is small: at most 100 years' worth."""
        return sorted(
            month for (month,) in df.select(self.spec.month()).distinct().collect()
        )

    def replace(self, df: DataFrame, *, skip_empty: bool = False) -> bool:
        """Overwrite the table and return whether a new version was committed.

        With `skip_empty`, an existing table is left unchanged if `df` is empty.
        """
        return self._write(df, self._current(), keep=[], skip_empty=skip_empty)

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose keys are not in the table, making the append idempotent."""
        current = self._current()
        if current.folders:
            df = merge.anti_join_keys(
                df, self._rows(current.folders).select(*key_columns)
            )
        self._append(df, current)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `df`, writing only new rows and tombstones."""
        current = self._current()
        self._append(
            df, current, keys_df.select(*self.spec.key) if current.folders else None
        )

    def write_differences(self, before: DataFrame, after: DataFrame) -> None:
        """Diff the stored snapshot `before` against `after` and write only the changed keys."""
        with staged(merge.diff_snapshots(before, after, self.spec.key)) as changes_df:
            self.replace_keys(
                changes_df, changes_df.dropna(subset="after").select("after.*")
            )

    def compact(self) -> bool:
        """Rewrite the table if it has tombstones, and return whether it was rewritten."""
        return bool(
            _filter_replaced_key_folders(self._current().folders)
        ) and self.replace(self.read(hidden=True))

    def replace_months(self, months: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given month partitions with `df`."""
        current = self._current()
        overwritten_folders = _filter_folders_by_month(current.folders, months)
        self._write(
            df,
            current,
            keep=[f for f in current.folders if f not in overwritten_folders],
        )

    def upsert(self, source_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `source_df` into the table. See `merge.upsert` for the merge semantics."""
        target_df = self.read()
        with staged(source_df) as changes_df:
            if not changes_df.isEmpty():
                merge.validate_merge_cardinality(target_df, changes_df, key_columns)
                self.replace(merge.upsert(target_df, changes_df, key_columns))

    def location(self) -> str | None:
        """Return a path or glob for exactly the current rows, or None if there are tombstones."""
        current = self._current()
        if _filter_replaced_key_folders(current.folders):
            return None
        if all(folder.startswith(f"v{current.number}-") for folder in current.folders):
            return f"{self.path}/{_top_level_folder(current.folders[0])}"
        return self._pattern(current.folders)

    def register(self) -> None:
        """Register the current version as an external table, or a view over rows and tombstones."""
        name = self.catalog_name
        folders = self._current().folders
        if location := self.location():
            register_external(self.spark, name, location, self.schema())
            return
        for suffix, table_folders, columns in (
            (ROWS, _filter_data_folders(folders), self.schema().names),
            (REPLACED, _filter_replaced_key_folders(folders), self.spec.key),
        ):
            location = self._pattern(table_folders)
            schema = self._dated(columns)
            register_external(self.spark, f"{name}_{suffix}", location, schema)
        register_view(
            self.spark,
            name,
            f"SELECT * EXCEPT ({VERSION}) FROM {name}_{ROWS} AS stored "
            f"LEFT ANTI JOIN {name}_{REPLACED} AS later ON {self._is_replaced()}",
        )

    def superseded(self) -> list[str]:
        """Return the data folders not referenced by the current or previous version."""
        current = self._current()
        in_use = set(
            map(
                _top_level_folder,
                current.folders + self._version(current.number - 1).folders,
            )
        )
        return [
            name for name in Folder(self.spark, self.path).names() if name not in in_use
        ]

    def release_superseded(self) -> None:
        """Delete superseded folders written by this instance. Other folders are never deleted."""
        if len(self._written) > 2:
            superseded = set(self.superseded())
            for folder in self._written:
                if folder.name in superseded:
                    folder.remove()
            self._written = [
                folder for folder in self._written if folder.name not in superseded
            ]

    def _version(self, version: int) -> _TableVersion:
        manifest = (
            self._published.read_text(_manifest_name(version)) if version > 0 else ""
        )
        return _TableVersion(version, manifest.split())

    def _current(self) -> _TableVersion:
        """Find the latest version by exponential search, which relies on gapless numbering."""
        version, stride = 0, 1
        while stride:
            if self._published.has(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return self._version(version)

    def _pattern(self, folders: list[str]) -> str:
        return self.path + "/{" + ",".join(folders) + "}"

    def _dated(self, columns: Sequence[str], *extra_fields: StructField) -> StructType:
        """Build a schema from the given columns, any extra fields and the version column."""
        fields = (
            [field for field in self.schema() if field.name in columns]
            if columns
            else []
        )
        return StructType([*fields, *extra_fields, StructField(VERSION, LongType())])

    def _is_replaced(self) -> str:
        key_condition = " AND ".join(
            f"stored.{name} <=> later.{name}" for name in self.spec.key
        )
        return f"{key_condition} AND zeroifnull(stored.{VERSION}) < later.{VERSION}"

    def _scan(self, folders: list[str], schema: StructType | None) -> DataFrame:
        if not folders:
            return schemas.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _rows(
        self, folders: list[str], keys_df: DataFrame | None = None, hidden: bool = False
    ) -> DataFrame:
        schema = self.schema()
        hidden_fields = self.spec.hidden if hidden else ()
        if tombstone_folders := _filter_replaced_key_folders(folders):
            schema = self._dated(schema.names, *hidden_fields)
        elif hidden_fields:
            schema = StructType([*schema, *hidden_fields])
        df = self._scan(_filter_data_folders(folders), schema)
        if keys_df is not None:
            df = merge.semi_join_keys(df, keys_df)
        if tombstone_folders:
            tombstones_df = self._scan(
                tombstone_folders, self._dated(self.spec.key)
            ).alias("later")
            df = df.alias("stored").join(
                tombstones_df, F.expr(self._is_replaced()), "left_anti"
            )
            return df.drop(VERSION)
        return df

    def _append(
        self, df: DataFrame, base: _TableVersion, replaced: DataFrame | None = None
    ) -> None:
        if (
            len({_top_level_folder(folder) for folder in base.folders})
            > MAX_APPENDED_FOLDERS
        ):
            initial_folders = [
                folder
                for folder in base.folders
                if _top_level_folder(folder) == _top_level_folder(base.folders[0])
            ]
            appended_folders = base.folders[len(initial_folders) :]
            keys_df = None
            if _filter_replaced_key_folders(appended_folders):
                keys_df = (
                    self._scan(_filter_replaced_key_folders(appended_folders), None)
                    .drop(VERSION)
                    .distinct()
                )
            self._write(
                self._rows(appended_folders, hidden=True),
                base,
                initial_folders,
                replaced=keys_df,
            )
            base = self._current()
        self._write(df, base, base.folders, skip_empty=True, replaced=replaced)

    def _write(
        self,
        df: DataFrame,
        base: _TableVersion,
        keep: list[str],
        skip_empty: bool = False,
        replaced: DataFrame | None = None,
    ) -> bool:
        """Commit the version after `base` from the `keep` folders, `df` and the `replaced` keys."""
        version = base.number + 1
        target = ManagedFolder(self.spark, self.path, f"v{version}")
        writes = [lambda: self._write_rows(df, target, version)]
        if replaced is not None:
            writes.append(lambda: self._write_keys(replaced, target, version))
        try:
            new_folders = sum(run_concurrently(self.spark, *writes), [])
        except Exception:
            target.remove()
            raise
        if (
            skip_empty
            and base.number
            and self._scan(new_folders, self._dated(())).isEmpty()
        ):
            target.remove()
            committed = False
        else:
            # A partitioned table's manifest lists an unpartitioned folder only while it is empty.
            folders = [
                f
                for f in keep + new_folders
                if not (self.spec.month and f.endswith(f"/{ROWS}"))
            ]
            folders = folders if _filter_data_folders(folders) else new_folders[:1]
            self._published.create_text(_manifest_name(version), "\n".join(folders))
            self._written.append(target)
            committed = True
        if self.catalog_name:
            self.register()
        return committed

    def _write_rows(
        self, df: DataFrame, target: ManagedFolder, version: int
    ) -> list[str]:
        if self.spec.schema:
            fields = (*self.spec.schema, *self.spec.hidden)
            df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in fields)
            )
        if self.spec.key:
            df = df.withColumn(VERSION, F.lit(version).cast("long"))
        folder = Folder(self.spark, f"{target.path}/{ROWS}")
        if not self.spec.month:
            df = (
                df.sortWithinPartitions(*self.spec.sorted_by)
                if self.spec.sorted_by
                else df
            )
            df.write.parquet(folder.path)
            return [f"{target.name}/{ROWS}"]
        # Rebalance to avoid small files while still splitting large months across tasks.
        rebalanced_df = df.withColumn(MONTH, self.spec.month()).hint("rebalance", MONTH)
        rebalanced_df.write.partitionBy(MONTH).parquet(folder.path)
        partition_folders = [
            f"{target.name}/{ROWS}/{month}" for month in folder.names()
        ]
        return partition_folders or [f"{target.name}/{ROWS}"]

    def _write_keys(
        self, keys_df: DataFrame, target: ManagedFolder, version: int
    ) -> list[str]:
        tombstones_df = keys_df.withColumn(VERSION, F.lit(version)).to(
            self._dated(self.spec.key)
        )
        tombstones_df.write.parquet(f"{target.path}/{REPLACED}")
        return [f"{target.name}/{REPLACED}"]


def _manifest_name(version: int) -> str:
    return f"{version:010d}"


def _top_level_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _filter_replaced_key_folders(folders: list[str]) -> list[str]:
    return [folder for folder in folders if folder.endswith(f"/{REPLACED}")]


def _filter_data_folders(folders: list[str]) -> list[str]:
    return [folder for folder in folders if not folder.endswith(f"/{REPLACED}")]


def _filter_folders_by_month(folders: list[str], months: Sequence[int]) -> list[str]:
    suffixes = tuple(f"/{MONTH}={month}" for month in months)
    return [folder for folder in folders if folder.endswith(suffixes)]
