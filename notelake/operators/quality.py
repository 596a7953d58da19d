"""Declarative column-level data quality checks that run on any table and return the violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import all_of
from notelake.operators.foods import ESTIMATED, PENDING, REFERENCE_QUANTITIES, REVIEWED

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. Only `NOT_NULL` fails on nulls."""

    kind: str
    column: str
    accepted: tuple = ()

    def __str__(self) -> str:
        return f"{self.kind}({self.column})"

    def suspect(self) -> Column:
        """Return a candidate failure struct for a row, or null if it can't fail this check."""
        value = _quoted_col(self.column)
        is_candidate = {
            UNIQUE: value.isNotNull(),
            NOT_NULL: value.isNull(),
            ACCEPTED_VALUES: value.isNotNull() & ~value.isin(*self.accepted),
        }[self.kind]
        entry = F.struct(
            F.lit(self.kind).alias("teste"),
            F.lit(self.column).alias("coluna"),
            value.cast("string").alias("valor"),
        )
        return F.when(is_candidate, entry)


FOOD_DIMENSION_CHECKS = (
    Check(UNIQUE, "id_alimento"),
    Check(NOT_NULL, "id_alimento"),
    Check(UNIQUE, "nome_alimento"),
    Check(NOT_NULL, "nome_alimento"),
    Check(NOT_NULL, "unidade_de_medida"),
    Check(ACCEPTED_VALUES, "unidade_de_medida", tuple(REFERENCE_QUANTITIES)),
    Check(NOT_NULL, "status"),
    Check(ACCEPTED_VALUES, "status", (PENDING, ESTIMATED, REVIEWED)),
    Check(NOT_NULL, "quantidade_referencia"),
)


def find_check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the row count for each check and failing value, in a single scan."""
    candidates = F.array(*(check.suspect() for check in dict.fromkeys(checks)))
    return (
        df.select(F.inline(candidates))
        .filter(F.col("teste").isNotNull())
        .groupBy("teste", "coluna", "valor")
        .agg(F.count("*").alias("linhas"))
        .filter((F.col("teste") != UNIQUE) | (F.col("linhas") > 1))
    )


def count_failed_rows(
    failures_df: DataFrame, checks: Sequence[Check]
) -> dict[Check, int]:
    """Count failing rows per check from the output of `find_check_failures`; 0 is a pass."""
    totals = failures_df.groupBy("teste", "coluna").sum("linhas").collect()
    counts_by_check = {(kind, column): row_count for kind, column, row_count in totals}
    return {
        check: counts_by_check.get((check.kind, check.column), 0) for check in checks
    }


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the row count (`linhas`) and null count (`nulos`) per column, in a single scan."""
    column_stats = (
        F.struct(
            F.lit(name).alias("coluna"),
            F.count("*").alias("linhas"),
            F.count_if(_quoted_col(name).isNull()).alias("nulos"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compute_completeness(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the count of rows without nulls."""
    is_complete = all_of(*(_quoted_col(name).isNotNull() for name in df.columns))
    return df.agg(
        F.count("*").alias("linhas"), F.count_if(is_complete).alias("linhas_completas")
    )
