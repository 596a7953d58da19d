"""Tests for the bronze table audit and how its work is distributed across Spark tasks."""

import pytest
from pyspark.sql import functions as F

from notelake import schemas
from notelake.reports import audit
from tests.support import assert_rows_equal, make_df, recorded_tasks, rows_of, utc

JULY_2 = utc(2026, 7, 2).date()


def test_skewed_owner_is_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 2000, raising=False)
    line_number = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=20).select(
        F.least(F.col("id") + 1, F.lit(1)).alias("owner_id"),
        F.format_string("%d.md", F.floor(line_number / 3)).alias("nome_arquivo"),
        F.date_sub(F.lit(JULY_2), (line_number / 3 % 500).cast("int")).cast("string"),
        line_number.alias("ordem"),
    )
    df = df.toDF(*schemas.NOTE_KEY, "data_referencia", "ordem")
    with recorded_tasks(spark) as task_metrics:
        result = rows_of(audit.bronze_audit({"linhas": df}))
    assert result == [("linhas", 1, 60_000, 19_999, 20_000, 0, 500, JULY_2)]
    assert (
        0
        < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics)
        <= 6000
    )


def test_file_with_multiple_dates_is_counted_once(spark):
    dates = ["2026-07-01", "2026-07-02", "ontem", None]
    labels = [(1, "a.md", date, "peso", "80") for date in dates]
    labels += [(1, "b.md", date, "peso", "80") for date in dates[1:] * 2]
    result_df = audit.bronze_audit({"rotulos": make_df(spark, schemas.LABELS, labels)})
    assert_rows_equal(result_df, [("rotulos", 1, 10, 3, 2, 6, 1, JULY_2)])


def test_non_skewed_owners_are_shuffled_once(spark):
    df = spark.range(30_000, numPartitions=4).select(
        F.floor(F.col("id") / 300).alias("owner_id"),
        F.format_string("%d.md", F.col("id") % 100).alias("nome_arquivo"),
        F.date_sub(F.lit(JULY_2), (F.col("id") % 50).cast("int")).cast("string"),
        "id",
    )
    df = df.toDF(*schemas.NOTE_KEY, "data_referencia", "ordem")
    with recorded_tasks(spark) as task_metrics:
        result = rows_of(audit.bronze_audit({"a": df, "b": df}))
    totals = (300, 0, 100, 0, 50, JULY_2)
    assert_rows_equal(
        result, [(table, owner, *totals) for table in "ab" for owner in range(100)]
    )
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics)
        < 61_000
    )


@pytest.mark.parametrize(
    "size", [10, 160, 1000], ids=["all large", "one large", "none large"]
)
def test_null_and_duplicate_handling_is_independent_of_skew_threshold(
    spark, monkeypatch, size
):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", size)
    dates = ["2026-07-01", "2026-07-02", "ontem", None]
    labels = [(1, "a.md", date, "peso", "80") for date in dates]
    labels += [(1, "b.md", date, "peso", "80") for date in dates[1:] * 2]
    labels += [
        (None, None, "2026-07-02", "peso", value) for value in ("80", "81", None, None)
    ]
    labels += [(None, "", "2026-07-02", None, "peso")] + [(None,) * 5] * 2
    reflections = [(owner, "a.md", "2026-07-02", None) for owner in range(1, 201)]
    tables = {
        "rotulos": make_df(spark, schemas.LABELS, labels),
        "reflexoes": make_df(spark, schemas.REFLECTIONS, reflections),
        "tarefas": make_df(spark, schemas.TASKS, []),
    }
    expected = [
        ("rotulos", 1, 10, 3, 2, 6, 1, JULY_2),
        ("rotulos", None, 7, 2, 2, 2, 1, JULY_2),
    ]
    expected += [
        ("reflexoes", owner, 1, 0, 1, 0, 0, JULY_2) for owner, *_ in reflections
    ]
    assert_rows_equal(audit.bronze_audit(tables), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        audit.bronze_audit({"rotulos": make_df(spark, schemas.LABELS, [])}), []
    )
