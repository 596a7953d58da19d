"""Build the calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notelake.functions.dates import CALENDAR_END, CALENDAR_START, to_date_key


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per date from `start` to `end` inclusive, in the `data` column."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    start_date = F.lit(start.isoformat()).cast("date")
    return offsets.select(F.date_add(start_date, F.col("id").cast("int")).alias("data"))


def calendar_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return ordered dates with their keys and date parts, using ISO weeks and calendar years."""
    day = F.col("data")
    return build_date_spine(spark, start, end).select(
        to_date_key(day).alias("id_calendario"),
        day,
        F.dayofmonth(day).cast("long").alias("dia"),
        F.month(day).cast("long").alias("mes"),
        F.date_format(day, "MMMM").alias("mes_nome"),
        F.year(day).cast("long").alias("ano"),
        F.weekofyear(day).cast("long").alias("semana_do_ano"),
        F.quarter(day).cast("long").alias("trimestre"),
        (F.weekday(day) < 5).alias("eh_semana_util"),
    )
