"""Input tables for jobs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notelake import schemas, tables
from notelake.sources.folders import Folder
from notelake.sources.lake import Lake
from notelake.sources.stored import StoredTable

INPUT_SCHEMAS = {
    "notas": schemas.NOTES,
    "notas_tarefas": schemas.TASKS,
    "notas_nutricao": schemas.MEALS,
    "notas_atributos": schemas.LABELS,
    "notas_introspeccao": schemas.REFLECTIONS,
    "notas_nutricao_enriquecida": schemas.ITEMS,
    "d_alimento": schemas.FOODS,
    "dlq_alimento": schemas.FOOD_DLQ,
    "respostas_estimativa": schemas.REPLIES,
    "revisoes_alimento": schemas.REVIEWS,
    "perfis": schemas.PROFILES,
}
# Lake tables that can be used as inputs.
STORED_INPUTS = {
    spec.name: spec
    for spec in (
        tables.NOTES,
        *tables.BRONZE,
        tables.FOODS,
        tables.FOOD_DLQ,
        tables.REPLIES,
        tables.DIET_FACT,
        tables.HEALTH_FACT,
    )
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`, failing fast if the table or any column is missing.

    Without this check, Spark would fill a missing column with nulls and a job would publish them.
    """
    actual_columns = set(spark.read.parquet(path).columns)
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """A folder of input tables, each a file or folder named `NAME.parquet`.

    The folder may also be a lake root, in which case inputs without a `NAME.parquet` fall back to
    the lake's tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("no input location is set")
        self.spark = spark
        self._folder = Folder(spark, folder)
        if not self._folder.exists():
            raise FileNotFoundError(f"the input location {folder} doesn't exist")
        self._lake = Lake(spark, folder, catalog_prefix=None)

    def has(self, name: str) -> bool:
        return self._is_delivered(name) or self._is_stored(name)

    def read(self, name: str) -> DataFrame:
        """Lazily read the table with its declared schema."""
        if self._is_delivered(name):
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))
        if not self._is_stored(name):
            raise FileNotFoundError(f"{self._folder.path} holds no table {name}")
        stored_df = self._lake.read(STORED_INPUTS[name])
        return stored_df.select(*INPUT_SCHEMAS.get(name, stored_df.schema).names)

    def stored(self, name: str) -> StoredTable | None:
        """Return the lake table with this name, or None if it doesn't exist."""
        return self._lake.table(STORED_INPUTS[name]) if self._is_stored(name) else None

    def location(self, name: str) -> str | None:
        """Return a path or glob whose files contain exactly the table's rows, if one exists."""
        if self._is_delivered(name):
            return self._path(name)
        return self._lake.table(STORED_INPUTS[name]).location()

    def read_checked(self, name: str) -> DataFrame:
        """Read the table, validating that a `NAME.parquet` input has every declared column."""
        if self._is_delivered(name):
            return read_table(self.spark, self._path(name), INPUT_SCHEMAS[name])
        return self.read(name)

    def read_optional(self, name: str) -> DataFrame:
        """Like `read_checked`, but return an empty DataFrame if the table doesn't exist."""
        if self.has(name):
            return self.read_checked(name)
        return schemas.create_empty_df(self.spark, INPUT_SCHEMAS[name])

    def _is_delivered(self, name: str) -> bool:
        return name in INPUT_SCHEMAS and self._folder.has(f"{name}.parquet")

    def _is_stored(self, name: str) -> bool:
        return name in STORED_INPUTS and self._lake.table(STORED_INPUTS[name]).exists()

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"
