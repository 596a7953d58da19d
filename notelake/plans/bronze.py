"""Register the bronze directories as external tables in the catalog."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import tables
from notelake.operators.quality import count_nulls
from notelake.sources.lake import Lake


def register_bronze(lake: Lake) -> DataFrame:
    """Register the six bronze tables as `raw_` tables, and count rows and nulls via the catalog.

    Writing a table also registers it, so this is only needed for a new catalog or a missing entry.
    """
    profiles = []
    for table in map(lake.table, tables.BRONZE):
        table.register()
        table_name = F.lit(table.catalog_name.partition(".")[2]).alias("tabela")
        profiles.append(
            count_nulls(lake.spark.table(table.catalog_name)).select(table_name, "*")
        )
    return reduce(DataFrame.unionByName, profiles)
