"""Pivot labels such as `peso: 80,4` from one row per label to one row per owner and day.

If two files set the same label for the same day, the lexicographic maximum is kept.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import with_required_column
from notelake.functions.dates import real_date
from notelake.schemas import DAY_KEY

WEIGHT = "peso"
SATISFACTION = "satisfacao"
BODY_FAT = "gordura corporal"

# Any line with a colon is a label, so cap their number: Spark can't plan a much wider table.
MAX_TABLE_WIDTH = 50_000
MAX_LABEL_AGGREGATES = 64
ESCAPED_LABEL_PREFIX = "rotulo_"


def filter_invalid_dates(df: DataFrame) -> DataFrame:
    """Return the rows whose `data_referencia` is not a valid date."""
    return df.filter(real_date(F.col("data_referencia")).isNull())


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the rows with a valid `data_referencia`, adding the parsed date as `data`."""
    return with_required_column(df, "data", real_date(F.col("data_referencia")))


def parse_satisfaction_score(text: Column) -> Column:
    """Parse a satisfaction label as a number; null unless it is exactly one of '1' to '5'."""
    return F.when(text.isin("1", "2", "3", "4", "5"), text.try_cast("long"))


def day_value(label: str) -> Column:
    """Build the aggregate expression for a label's daily value."""
    return F.max(F.when(F.col("tipo") == label, F.col("valor")))


def label_to_column_name(label: str, taken: Sequence[str] = DAY_KEY) -> str:
    """Convert a label to a portable, collision-free column name.

    Plain labels keep their name unless it is in `taken`; 'p.s.' becomes `rotulo_p_2e_s_2e_`.
    """
    if re.fullmatch("[a-z][a-z0-9_]*", label) and not (
        label in taken or label.startswith(ESCAPED_LABEL_PREFIX)
    ):
        return label
    return ESCAPED_LABEL_PREFIX + re.sub(
        "[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", label
    )


def pivot_fixed(
    labels: DataFrame, names: Sequence[str] = (WEIGHT, SATISFACTION)
) -> DataFrame:
    """Pivot a few labels into string columns. Days with only other labels are kept, with nulls."""
    return labels.groupBy(*DAY_KEY).agg(
        *(day_value(n).alias(label_to_column_name(n)) for n in names)
    )


def pack_labels(
    labels: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return daily rows with the named labels packed in one column, and an accessor per label.

    One aggregate per label is fastest for a few labels, but each is evaluated for every row. With
    hundreds of labels the data is sparse, so a map is used instead, at the cost of a second shuffle.
    """
    label, packed = F.col("tipo"), F.col("_labels")
    if 0 < len(names) <= MAX_LABEL_AGGREGATES:
        values = F.array(*map(day_value, names)).alias("_labels")
        return labels.groupBy(*DAY_KEY).agg(values), {
            n: packed[i] for i, n in enumerate(names)
        }
    entries = F.collect_list(F.when(label.isNotNull(), F.struct("tipo", "valor")))
    daily_df = (
        labels.groupBy(*DAY_KEY, F.when(label.isin(list(names)), label).alias("tipo"))
        .agg(F.max("valor").alias("valor"))
        .groupBy(*DAY_KEY)
        .agg(F.map_from_entries(entries).alias("_labels"))
    )
    return daily_df, {name: packed[name] for name in names}


def build_label_columns(
    label_exprs: dict[str, Column], taken: Sequence[str] = DAY_KEY
) -> list[Column]:
    """Alias each label expression to its column name, storing the label in the column metadata."""
    return [
        v.alias(label_to_column_name(n, taken), metadata={"tipo": n})
        for n, v in label_exprs.items()
    ]


def pivot_dynamic(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot any number of labels, e.g. from `collect_distinct_labels`, into string columns."""
    daily_df, label_exprs = pack_labels(labels, names)
    return daily_df.select(*DAY_KEY, *build_label_columns(label_exprs))


def collect_distinct_labels(labels: DataFrame) -> list[str]:
    """Return the sorted distinct labels. Raise ValueError if there are over `MAX_TABLE_WIDTH`."""
    label_rows = labels.select("tipo").distinct().take(MAX_TABLE_WIDTH + 1)
    if len(label_rows) > MAX_TABLE_WIDTH:
        raise ValueError(
            f"there are over {MAX_TABLE_WIDTH} labels; name those that you need"
        )
    return sorted(label for (label,) in label_rows)


def profile_labels(wide_df: DataFrame) -> DataFrame:
    """Compute non-null and null day counts, min and max per label column of a wide table."""
    label_by_column = {
        f.name: f.metadata["tipo"] for f in wide_df.schema if "tipo" in f.metadata
    }
    values = F.array(*label_by_column).cast("array<string>")
    return (
        wide_df.select(F.posexplode(values).alias("column", "valor"))
        .filter(F.col("valor").isNotNull())
        .groupBy("column")
        .agg(
            F.count("*").alias("dias_com_valor"),
            (wide_df.count() - F.count("*")).alias("dias_nulos"),
            F.min("valor").alias("menor_valor"),
            F.max("valor").alias("maior_valor"),
        )
        .withColumn(
            "column",
            F.get(F.lit([*label_by_column.values()]).cast("array<string>"), "column"),
        )
        .withColumnRenamed("column", "tipo")
    )
