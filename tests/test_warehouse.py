from datetime import date

import pytest

from notelake import schemas, tables
from notelake.operators import quality
from notelake.plans import dashboard, warehouse
from notelake.queries import dashboards
from notelake.reports import audit
from tests.support import assert_rows_equal, failing_write, make_df, rows_of

FACT_TABLES = (tables.DIET_FACT, tables.HEALTH_FACT)


def make_food_mentions(spark, *mention_counts):
    rows = [
        (1, "2026-07-02", False, False, "1", unit, food)
        for food, unit, count in mention_counts
        for _ in range(count)
    ]
    return make_df(spark, schemas.ITEMS, rows)


def test_food_unit_is_immutable_while_dlq_ranks_full_history(spark, lake):
    initial_df = make_food_mentions(
        spark, ("arroz", "grama", 2), ("arroz", "unidade", 1)
    )
    updated_df = make_food_mentions(
        spark, ("arroz", "grama", 2), ("arroz", "unidade", 5), ("ovo", "unidade", 1)
    )
    for items_df in (initial_df, updated_df, updated_df):
        warehouse.append_new_foods(lake, items_df)
        warehouse.append_food_dlq(lake, items_df)
    foods_df = lake.read(tables.FOODS)
    assert_rows_equal(
        foods_df.select("nome_alimento", "unidade_de_medida", "quantidade_referencia"),
        [("arroz", "grama", 100), ("ovo", "unidade", 1)],
    )
    dlq_df = lake.read(tables.FOOD_DLQ).orderBy("created_at")
    assert rows_of(dlq_df, "unidade_observada", "quantidade") == [
        ("unidade", 1),
        ("grama", 2),
    ]


def test_unit_ties_break_alphabetically_with_nulls_last(spark, lake):
    items_df = make_food_mentions(
        spark, ("x", None, 1), ("x", "hora", 1), ("x", "fatia", 1)
    )
    warehouse.append_new_foods(lake, items_df)
    warehouse.append_food_dlq(lake, items_df)
    assert rows_of(lake.read(tables.FOODS), "unidade_de_medida") == [("fatia",)]
    assert_rows_equal(
        lake.read(tables.FOOD_DLQ).select("unidade_observada"), [("hora",), (None,)]
    )
    assert (
        lake.read(tables.FOOD_DLQ).select("created_at").dropna().distinct().count() == 1
    )


@pytest.fixture
def built(spark, lake):
    """Return a lake with facts built for rice in June and eggs in July. Only rice has nutrient values."""
    foods = [
        (1, "arroz", "grama", 100, "REVISADO", None, None, None, 3, 0, 28, 130),
        (2, "ovo", "unidade", 1, "PENDENTE"),
    ]
    items = [
        (1, "2026-06-01", False, False, "100", "grama", "arroz"),
        (1, "2026-07-01", False, False, "2", "unidade", "ovo"),
        (1, "ontem", False, False, "2", "unidade", "ovo"),
    ]
    health_days = [
        (1, day, 80.0, None, 23, 180, 2178.0)
        for day in ("20260601", "20260701", "20260702")
    ]
    lake.replace_all(
        {
            tables.FOODS: make_df(spark, schemas.FOODS, foods),
            tables.ITEMS: make_df(spark, schemas.ITEMS, items),
            tables.HEALTH_DAYS: make_df(spark, schemas.HEALTH_DAYS, health_days),
        }
    )
    warehouse.build_warehouse(lake, FACT_TABLES[::-1])
    return lake


def test_build_runs_only_selected_models_and_stops_on_failure(built):
    assert not built.table(tables.CALENDAR).exists()
    assert rows_of(built.read(tables.UNDATED_ITEMS), "data_referencia") == [("ontem",)]
    files_before = [built.read(spec).inputFiles() for spec in FACT_TABLES]
    with failing_write(tables.DIET_FACT):
        warehouse.build_warehouse(built, FACT_TABLES)
    assert [built.read(spec).inputFiles() for spec in FACT_TABLES] == files_before
    with pytest.raises(ValueError, match="no such models"):
        warehouse.build_warehouse(built, [tables.ITEMS])


def test_restatement_rebuilds_only_affected_months_and_recovers_from_failure(built):
    built.table(tables.FOODS).replace(built.read(tables.FOODS).fillna(70, ["caloria"]))
    with failing_write(tables.HEALTH_FACT):
        warehouse.restate_facts(built)
    assert warehouse.restate_facts(built) == [202607]
    assert warehouse.restate_facts(built) == []

    restated_facts = [rows_of(built.read(spec)) for spec in FACT_TABLES]
    calories_df = built.read(tables.HEALTH_FACT).select(
        "data_referencia", "caloria_consumida"
    )
    assert_rows_equal(
        calories_df, [(20260601, 130.0), (20260701, 140.0), (20260702, 0.0)]
    )
    warehouse.build_warehouse(built, FACT_TABLES)
    for spec, rows in zip(FACT_TABLES, restated_facts):
        assert_rows_equal(built.read(spec), rows)


def test_diet_reports_read_materialized_fact_and_prune_partitions(spark, built):
    duplicate_id_df = make_df(
        spark, schemas.FOODS, [(1, "aipim", "grama", 100, "REVISADO")]
    )
    built.table(tables.FOODS).replace(
        built.read(tables.FOODS).union(duplicate_id_df).fillna(70, ["caloria"])
    )
    macros_df = dashboards.daily_macros(spark, built.root)
    assert rows_of(macros_df, "caloria") == [(None,), (130.0,)]
    assert all("f_dieta_diaria" in file for file in macros_df.inputFiles())
    detail_df = dashboards.diet_detail(spark, built.root, days=[20260601])
    assert rows_of(detail_df, "id_alimento", "nome_alimento") == [(1, "arroz")]
    assert all("month=202606" in file for file in detail_df.inputFiles())


def test_dashboard_flags_days_pending_restatement(spark, built):
    duplicate_id_df = make_df(
        spark, schemas.FOODS, [(2, "clara", "grama", 100, "REVISADO")]
    )
    built.table(tables.FOODS).replace(
        built.read(tables.FOODS).union(duplicate_id_df).fillna(70, ["caloria"])
    )
    warehouse.build_warehouse(built, [tables.CALENDAR])
    daily_series_df = dashboard.publish_diet_dashboard(built, [20260701])
    assert_rows_equal(
        daily_series_df.select(
            "data", "itens", "itens_defasados", "caloria", "caloria_consumida"
        ),
        [
            (date(2026, 6, 1), 1, 0, 130.0, 130.0),
            (date(2026, 7, 1), 1, 1, None, 0.0),
            (date(2026, 7, 2), 0, 0, None, 0.0),
        ],
    )
    assert rows_of(built.read(tables.DASHBOARD_ITEMS), "nome_alimento") == [("clara",)]


def test_dlq_replay_is_idempotent_and_conversions_persist_across_rebuilds(spark, built):
    conflicting_items_df = make_food_mentions(
        spark, ("arroz", "kgrama", 1), ("arroz", "fatia", 1)
    )
    built.table(tables.ITEMS).replace(
        built.read(tables.ITEMS).union(conflicting_items_df)
    )
    conflicts = [(None, "arroz", unit) for unit in ("kgrama", "kgrama", "fatia")]
    built.table(tables.FOOD_DLQ).replace(make_df(spark, schemas.FOOD_DLQ, conflicts))
    warehouse.build_warehouse(built, FACT_TABLES)
    with failing_write(tables.HEALTH_FACT):
        warehouse.replay_dead_letters(built)
    for _ in range(2):
        factors_df = warehouse.replay_dead_letters(built)
    assert_rows_equal(
        factors_df,
        [("arroz", "kgrama", "grama", 1000.0), ("arroz", "fatia", "grama", None)],
    )

    replayed_facts = [rows_of(built.read(spec)) for spec in FACT_TABLES]
    calories_df = built.read(tables.HEALTH_FACT).select(
        "data_referencia", "caloria_consumida"
    )
    assert_rows_equal(
        calories_df, [(20260601, 130.0), (20260701, 0.0), (20260702, 1300.0)]
    )
    warehouse.build_warehouse(built, FACT_TABLES)
    for spec, rows in zip(FACT_TABLES, replayed_facts):
        assert_rows_equal(built.read(spec), rows)


def test_check_foods_reports_failure_counts_for_all_nine_checks(spark, lake):
    foods = [(1, "a", "grama", 100, "PENDENTE"), (1, "b", "l", None, "PENDENTE")]
    failure_counts = warehouse.check_foods(lake, make_df(spark, schemas.FOODS, foods))
    assert len(failure_counts) == 9
    assert {str(check): count for check, count in failure_counts.items() if count} == {
        "unique(id_alimento)": 2,
        "accepted_values(unidade_de_medida)": 1,
        "not_null(quantidade_referencia)": 1,
    }


def test_quality_checks_support_arbitrary_tables_and_column_names(spark):
    df = make_df(spark, "`a.b` int", [(1,), (1,), (2,), (None,), (None,)])
    checks = [
        quality.Check(quality.UNIQUE, "a.b"),
        quality.Check(quality.NOT_NULL, "a.b"),
        quality.Check(quality.ACCEPTED_VALUES, "a.b", (1,)),
    ]
    assert_rows_equal(
        quality.find_check_failures(df, checks).drop("coluna"),
        [("unique", "1", 2), ("not_null", None, 2), ("accepted_values", "2", 1)],
    )


def test_quantity_of_exactly_five_times_median_is_not_an_outlier(spark):
    quantities = ["0.09"] * 20 + [
        "0.45",
        "0.4500000001",
        "0.4500000000000001",
        "9" * 40,
    ]
    items_df = make_df(
        spark,
        schemas.ITEMS,
        [(1, "", False, False, q, "hora", "x") for q in quantities],
    )
    outliers = sorted(rows_of(audit.quantity_outliers(items_df), "quantidade"))
    assert outliers == [(0.4500000000000001,), (0.4500000001,), (1e40,)]
