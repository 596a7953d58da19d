"""Tests for the physical plan properties that jobs need in order to scale to a large cluster."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from notelake import schemas, tables
from notelake.operators import facts, meals, notes, skew
from notelake.operators.ranking import with_position
from notelake.queries import dashboards, derived, models, nutrients, quality
from notelake.queries.sql import load_statement
from notelake.sources.inputs import Inputs
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, make_df, rows_of, settings, write_inputs

# Simulate large data: disable automatic broadcast joins and lower the AQE size thresholds to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_executed_plan(df) -> str:
    df.collect()
    return get_plan(df)


@pytest.fixture
def inputs(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Inputs(spark, small_data)


@pytest.fixture
def hot_items(spark):
    """Return skewed items in which a third of the rows share one food key."""
    name = F.when(F.col("id") % 3 == 0, "arroz").otherwise(
        (F.col("id") % 9973).cast("string")
    )
    return spark.range(200_000, numPartitions=8).select(
        F.xxhash64("id").alias("owner_id"),
        F.lit("2026-07-02").alias("data_referencia"),
        F.lit("100").alias("quantidade"),
        F.lit("grama").alias("unidade"),
        name.alias("alimento"),
    )


def test_enrich_meals_uses_no_shuffle_or_python_udf(inputs):
    plan = get_plan(meals.enrich_meals(inputs.read("notas_nutricao")))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(foi_feito,true)" in plan


@pytest.mark.parametrize(
    "extract",
    [
        notes.extract_tasks,
        notes.extract_meals,
        notes.extract_reflections,
        notes.quarantine_notes,
    ],
)
def test_extraction_uses_one_shuffle_one_udf_and_one_section_split(inputs, extract):
    plan = get_plan(
        extract(notes.parse_notes(notes.get_current_notes(inputs.read("notas"))))
    )
    assert [plan.count(step) for step in ("Exchange", "ArrowEvalPython", ", ## ,")] == [
        1,
        1,
        1,
    ]


def test_lines_are_trimmed_without_regex_scan(inputs):
    plan = get_plan(notes.extract_tasks(notes.parse_notes(inputs.read("notas"))))
    assert "regexp_replace" not in plan and "RLIKE" not in plan


def test_dimension_snapshots_are_compared_in_one_shuffle(spark):
    old = [(1, "arroz"), (1, "arroz"), (2, "ovo"), (3, "pao"), (3, "pao"), (4, None)]
    new = [(1, "arroz"), (2, "ovo", "unidade"), (5, "jaca"), (5, "jaca")]
    changed_df = facts.find_changed_foods(
        *(make_df(spark, schemas.FOODS, rows) for rows in (old, new))
    )
    assert get_plan(changed_df).count("Exchange") == 1
    assert sorted(rows_of(changed_df)) == [("jaca",), ("ovo",), ("ovo",), ("pao",)]


def test_similar_food_matches_are_merged_and_ranked_in_one_shuffle(spark, small_data):
    plan = get_plan(nutrients.retrieve_similar_foods(spark, small_data))
    assert plan.partition("Union")[0].count("Exchange") == 1


def test_health_fact_scans_each_table_once(inputs):
    plan = get_plan(derived.health_fact(inputs))
    assert plan.count("FileScan") == 4
    assert "SinglePartition" not in plan and "nome_arquivo" not in plan


def test_warehouse_scans_items_at_most_three_times_without_broadcast_joins(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, **make_edge_case_tables())
    explain_conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    with settings(spark, explain_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        models.build_warehouse(spark, data_dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    executed_plans = "".join(
        plan.partition("== Initial Plan ==")[0] for plan in plans if plan
    )
    assert (
        0 < executed_plans.count(f"{data_dir}/notas_nutricao_enriquecida.parquet") <= 3
    )


def test_filters_and_limits_are_pushed_down(spark, inputs, small_data):
    assert "PushedFilters: [In(quantidade" in get_plan(
        quality.odd_quantities(spark, small_data)
    )
    assert "[In(data_referencia, [2026-06-05" in get_plan(
        dashboards.diet_detail(spark, small_data)
    )
    assert "TakeOrderedAndProject" in get_plan(
        dashboards.latest_meals(spark, small_data)
    )
    top_foods_plan = get_plan(dashboards.top_calorie_foods(spark, small_data))
    assert "Partial" in top_foods_plan and top_foods_plan.count("FileScan") == 2


def test_hot_key_is_spread_across_partitions_when_dimension_is_too_large_to_broadcast(
    spark, inputs, hot_items
):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        diet = facts.build_diet_items(hot_items, inputs.read("d_alimento"))
        partition_sizes = [
            size for _, size in rows_of(diet.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) <= 200_000 / 8


def test_diet_fact_matches_sql_when_join_is_split_by_key_frequency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "COMMON_KEYS", 12)
    data_dir = write_inputs(tmp_path, **make_edge_case_tables())
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            models.diet_fact(spark, data_dir), data_dir, load_statement("diet_fact")
        )


def test_join_hot_keys_enables_skew_join_against_own_aggregate(spark, hot_items):
    counts_df = hot_items.groupBy("alimento").count()
    agg_exprs = [F.max("owner_id"), F.sum("count")]
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_executed_plan(
            hot_items.join(counts_df, "alimento").agg(*agg_exprs)
        )
        joined_df = skew.join_hot_keys(hot_items, counts_df, ["alimento"])
        assert "skew=true" in get_executed_plan(joined_df.agg(*agg_exprs))


def test_positions_are_consecutive_and_ordered_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = with_position(spark.range(50_000), F.desc("id"))
        assert ranked_df.rdd.getNumPartitions() > 8
        assert "SinglePartition" not in get_plan(ranked_df)
        assert rows_of(ranked_df) == [(n + 1, 49_999 - n) for n in range(50_000)]


def test_reports_are_sorted_by_date_descending(spark, small_data):
    days = [
        day for (day,) in rows_of(dashboards.daily_macros(spark, small_data), "data")
    ]
    non_null_days = sorted(filter(None, days), reverse=True)
    assert days == non_null_days + [None] * (len(days) - len(non_null_days))
    date_keys = rows_of(dashboards.diet_detail(spark, small_data), "data_referencia")
    assert date_keys == sorted(date_keys, reverse=True)


@pytest.mark.parametrize("spec", [tables.ITEMS, tables.HEALTH_DAYS], ids=str)
def test_month_filter_prunes_most_of_snapshot_scan(spark, lake, spec):
    day = F.format_string("2026-%02d-%02d", F.col("id") % 12 + 1, F.col("id") % 25 + 1)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in schemas.ITEMS
    }
    df = spark.range(240_000, numPartitions=1).withColumns(
        null_columns | {"data_referencia": day}
    )
    snapshot_df = lake.materialize(spec, df)
    july_df = facts.filter_by_date_key(
        snapshot_df, lambda key: tables.month_of_key(key) == 202607
    )
    assert len(july_df.toArrow()) == 20_000
    scan = july_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 20_000 <= scan.metrics().apply("numOutputRows").value() <= 60_000
