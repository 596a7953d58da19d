"""Key-based deduplication, join and upsert helpers for incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.columns import all_of


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ranked by `order_by` descending.

    Spark also applies the rank limit before the shuffle, so each key shuffles at most one row per
    input partition, regardless of how many versions or duplicates it has.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order_by))
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys_df = keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns))
    conditions = (
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys_df.columns
    )
    return df.join(aliased_keys_df, all_of(*conditions), how)


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys_df`, using a null-safe join on all its columns."""
    return _join_on_keys(df, keys_df.distinct(), "left_semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, *, few: bool = False
) -> DataFrame:
    """Return the rows with no match in `keys_df`, using a null-safe join on all its columns.

    The keys usually come from an entire table. Spark underestimates the size of a single column of
    a wide, compressed table, so a broadcast join is allowed only when `few` is set.
    """
    return _join_on_keys(
        df, keys_df.distinct() if few else keys_df.hint("merge"), "left_anti"
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted, deleted and updated keys with their `before` and `after` rows.

    Each snapshot must have one row per key. A row missing from either snapshot is null.
    """
    row = F.struct(*before.columns)
    old_df = before.select(*keys, row.alias("before"))
    new_df = after.select(*keys, row.alias("after"))
    return old_df.join(new_df, list(keys), "full").filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    )


def validate_merge_cardinality(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `AmbiguousMergeError` if multiple source rows match the same target row."""
    duplicates_df = (
        source.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    conflict = duplicates_df.join(
        target.select(*keys).distinct(), list(keys), "left_semi"
    ).first()
    if conflict:
        key = {name: conflict[name] for name in keys}
        raise AmbiguousMergeError(
            f"{conflict['_rows']} source rows match the target row {key}"
        )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows and insert the other source rows, like SQL's MERGE.

    Matched rows take all source values, including nulls, and keep their target-only columns.
    Null keys never match, so source rows with a null key are always inserted.

    This uses a left join and an anti join rather than one full outer join, for which Spark
    supports neither broadcasting nor skew join optimization.
    """
    keys = list(keys)
    extra_columns = sorted(set(source.columns) - set(target.columns))
    if extra_columns:
        raise ValueError(f"the target has no columns {', '.join(extra_columns)}")
    changes_df = source.select(*keys, F.struct(*source.columns).alias("_source"))
    is_matched = F.col("_source").isNotNull()
    new_values = {
        name: F.when(is_matched, F.col("_source")[name]).otherwise(F.col(name))
        for name in source.columns
        if name not in keys
    }
    updated_df = (
        target.join(changes_df, keys, "left")
        .withColumns(new_values)
        .select(*target.columns)
    )
    inserted_df = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)
