"""Tests for the carry-over of open tasks, for individual owners and large shared folders."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from notelake import schemas
from notelake.reports import routine
from tests.support import assert_rows_equal, make_df, recorded_tasks, rows_of


def make_task(owner, day, done, description="ler", category="casa"):
    return (owner, "a.md", 0, day and f"2026-07-{day:02}", done, category, description)


def july(day):
    return date(2026, 7, day)


def make_large_tasks_df(spark, owner, description):
    """Build 30,000 tasks over ten days, open on the first five days and done on the last five."""
    day = F.col("id") % 10 + 1
    return spark.range(30_000, numPartitions=4).select(
        owner.alias("owner_id"),
        F.format_string("2026-07-%02d", day).alias("data_referencia"),
        (day > 5).alias("foi_feito"),
        F.lit("casa").alias("categoria"),
        description.alias("descricao"),
        F.lit(None).cast("long").alias("quantidade_esforco"),
    )


def test_non_skewed_owners_are_shuffled_once(spark):
    df = make_large_tasks_df(
        spark, F.floor(F.col("id") / 1000), F.floor(F.col("id") / 10).cast("string")
    )
    with recorded_tasks(spark) as task_metrics:
        days_open = rows_of(routine.task_carry_over(df), "dias")
    assert_rows_equal(days_open, [(1,), (2,), (3,), (4,), (5,)] * 3000)
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics)
        < 31_000
    )


@pytest.mark.parametrize("owner", [7, None])
def test_hot_key_is_aggregated_before_shuffle(spark, owner):
    df = make_large_tasks_df(spark, F.lit(owner).cast("long"), F.lit("ler"))
    with recorded_tasks(spark) as task_metrics:
        result = rows_of(routine.task_carry_over(df))
    assert_rows_equal(
        result, [(owner, "casa", "ler", july(n), july(6), 6 - n) for n in range(1, 6)]
    )
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics) < 100
    )


@pytest.mark.parametrize(
    "limit", [0, 5, 100], ids=["all large", "one large", "none large"]
)
def test_null_and_duplicate_handling_is_independent_of_skew_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(routine, "LARGE_OWNER_ROWS", limit, raising=False)
    done_flags_by_day = {
        1: [False, False],
        2: [None],
        3: [None, False],
        4: [False, None, True],
        5: [False],
    }
    rows = [
        make_task(1, day, done)
        for day, flags in done_flags_by_day.items()
        for done in flags
    ]
    rows += [
        make_task(1, 1, False, "ler ++"),
        make_task(1, 32, True),
        make_task(1, None, False),
    ]
    rows += [make_task(None, day, day == 9, None, None) for day in (1, 1, 9)]
    rows += [
        make_task(2, 1, False, ""),
        make_task(2, 2, True, None),
        make_task(2, 3, True, "+"),
    ]
    rows += [make_task(owner, 2, True) for owner in range(10, 110)]
    expected = [
        (1, "casa", "ler", july(1), july(4), 3),
        (1, "casa", "ler", july(3), july(4), 1),
        (1, "casa", "ler", july(5), None, None),
        (None, None, None, july(1), july(9), 8),
        (2, "casa", "", july(1), july(3), 2),
    ]
    assert_rows_equal(
        routine.task_carry_over(make_df(spark, schemas.TASKS, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(routine.task_carry_over(make_df(spark, schemas.TASKS, [])), [])
