"""The output location of all jobs: one folder per layer, one subfolder per table."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from notelake.concurrency import run_concurrently
from notelake.scratch import create_scratch_folder
from notelake.sources.catalog import create_database, drop_database
from notelake.sources.folders import Folder
from notelake.sources.stored import StoredTable, TableSpec

# Layers registered in the catalog, mapped to their table name prefixes.
CATALOG_LAYERS = {"bronze": "raw_", "silver": "", "gold": ""}


class Lake:
    """The collection of tables stored under `root`.

    Bronze, silver and gold tables are also registered in the catalog, with one database per layer.
    `catalog_prefix` is prepended to database names, as in `dev_gold`; None disables registration.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        if not root:
            raise ValueError("no output location is set")
        self.spark = spark
        self.root = Folder(spark, root).path
        self.catalog_prefix = catalog_prefix
        self._tables: dict[str, StoredTable] = {}
        if catalog_prefix is not None:
            if not re.fullmatch(r"\w*", catalog_prefix, re.ASCII):
                raise ValueError(f"{catalog_prefix!r} can't be part of a database name")
            # Dropping a database deletes its location, so keep it separate from the table data.
            for layer in CATALOG_LAYERS:
                create_database(
                    spark, catalog_prefix + layer, f"{self.root}/catalog/{layer}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, without catalog registration."""
        return cls(spark, create_scratch_folder(spark).path, catalog_prefix=None)

    @classmethod
    @contextmanager
    def named_scratch(cls, spark: SparkSession) -> Iterator["Lake"]:
        """Like `scratch`, but with uniquely named catalog databases that are dropped on exit."""
        folder = create_scratch_folder(spark)
        prefix = folder.name.replace("-", "_") + "_"
        try:
            yield cls(spark, folder.path, prefix)
        finally:
            for layer in CATALOG_LAYERS:
                drop_database(spark, prefix + layer)

    def table(self, spec: TableSpec) -> StoredTable:
        path = f"{self.root}/{spec.layer}/{spec.name}"
        if path not in self._tables:
            table = StoredTable(self.spark, path, spec, self._catalog_name(spec))
            self._tables.setdefault(path, table)
        return self._tables[path]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def materialize(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)

    def replace_all(self, dfs_by_spec: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        writes = (
            partial(self.table(spec).replace, df) for spec, df in dfs_by_spec.items()
        )
        run_concurrently(self.spark, *writes)

    def compact(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Compact the tables that have tombstones from merges, and return their specs."""
        return [spec for spec in specs if self.table(spec).compact()]

    def release_superseded(self) -> None:
        """Delete superseded folders written by this run. Streams call this after each batch."""
        for table in list(self._tables.values()):
            table.release_superseded()

    def _catalog_name(self, spec: TableSpec) -> str | None:
        if self.catalog_prefix is None or spec.layer not in CATALOG_LAYERS:
            return None
        return (
            f"{self.catalog_prefix}{spec.layer}.{CATALOG_LAYERS[spec.layer]}{spec.name}"
        )
