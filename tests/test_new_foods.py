"""Tests for food lookups against a dimension table whose size Spark underestimates."""

import pytest
from pyspark.sql import functions as F

from notelake import schemas, tables
from notelake.operators.estimates import filter_unknown_food_ids
from notelake.plans.warehouse import append_new_foods
from tests.support import make_df, recorded_tasks, rows_of

STORED_FOOD_COUNT = 100_000
# Allow for task metrics, which count toward the result size even when no rows are returned.
REPORT_BYTES = 50_000


@pytest.fixture
def foods(spark, lake):
    columns = {field.name: F.lit(None).cast(field.dataType) for field in schemas.FOODS}
    columns |= {
        "id_alimento": F.col("id"),
        "nome_alimento": F.format_string("bolo %d", "id"),
    }
    return lake.materialize(
        tables.FOODS, spark.range(STORED_FOOD_COUNT).withColumns(columns)
    )


def test_appends_new_foods_without_collecting_stored_names(spark, lake, foods):
    items = make_df(
        spark, schemas.ITEMS, [{"alimento": name} for name in ("bolo 7", "jaca", None)]
    )
    with recorded_tasks(spark) as tasks:
        append_new_foods(lake, items)
        append_new_foods(lake, items)
    assert lake.read(tables.FOODS).count() == STORED_FOOD_COUNT + 2
    assert max(task.resultSize() for task in tasks) <= REPORT_BYTES


def test_finds_unknown_ids_without_collecting_stored_ids(spark, foods):
    reviews = make_df(spark, "id_alimento long", [(7,), (STORED_FOOD_COUNT,)])
    with recorded_tasks(spark) as tasks:
        assert rows_of(filter_unknown_food_ids(reviews, foods)) == [
            (STORED_FOOD_COUNT,)
        ]
    assert max(task.resultSize() for task in tasks) <= REPORT_BYTES
