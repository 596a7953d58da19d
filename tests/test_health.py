"""Tests for labels, health days and the energy balance, using a hand-calculated sample week."""

import random
from datetime import date, timedelta

import pytest

from notelake import schemas, tables
from notelake.operators import facts
from notelake.operators.calendar import calendar_dimension
from notelake.operators.health import enrich_health
from notelake.operators.labels import label_to_column_name, profile_labels
from notelake.plans import enrich
from notelake.queries.sql import load_statement
from notelake.reports import weight
from tests.odd_tables import EDGE_CASE_LABELS, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows_of,
    settings,
)


def make_labels_df(spark, rows):
    return make_df(
        spark, schemas.LABELS, [(1, f"{n}.md", *row) for n, row in enumerate(rows)]
    )


@pytest.fixture
def no_profiles(spark):
    return schemas.create_empty_df(spark, schemas.PROFILES)


def test_energy_balance_for_sample_week(spark, no_profiles):
    labels = make_labels_df(
        spark,
        [
            ("2026-07-01", "peso", ""),
            ("2026-07-02", "peso", "80,0"),
            ("2026-07-03", "sono", "8"),
            ("2026-07-06", "peso", "82,0"),
            ("2026-07-07", "peso", ""),
        ],
    )
    foods = [
        (1, "arroz", "grama", 100, "REVISADO", None, None, None, 3, 0, 28, 130),
        (2, "ovo", "unidade", 1, "REVISADO", None, None, None, 6, 5, 1, 70),
        (3, "academia", "hora", 1, "REVISADO", None, None, None, 0, 0, 0, -400),
    ]
    items = [
        (1, "2026-07-02", False, False, "200", "grama", "arroz"),
        (1, "2026-07-02", False, False, "2", "unidade", "ovo"),
        (1, "2026-07-02", True, False, "1.50", "hora", "academia"),
        (1, "2026-07-02", False, False, "1", "unidade", "arroz"),
        (1, "2026-07-03", False, False, "100", "grama", "arroz"),
        (1, "2026-07-04", False, False, "1", "unidade", "ovo"),
    ]
    diet_items = facts.build_diet_items(
        make_df(spark, schemas.ITEMS, items), make_df(spark, schemas.FOODS, foods)
    )
    assert_rows_equal(
        facts.health_fact(enrich_health(labels, no_profiles), diet_items),
        [
            (1, 20260701, 23, None, 180, None, 0.0, None, None, None, 0.0, None),
            (
                1,
                20260702,
                23,
                80.0,
                180,
                2178.0,
                400.0,
                2778.0,
                -2378.0,
                1.5,
                18.0,
                144.0,
            ),
            (
                1,
                20260703,
                23,
                80.5,
                180,
                2184.0,
                130.0,
                2184.0,
                -2054.0,
                None,
                3.0,
                144.9,
            ),
            (
                1,
                20260706,
                23,
                82.0,
                180,
                2202.0,
                0.0,
                2202.0,
                -2202.0,
                None,
                0.0,
                147.6,
            ),
            (
                1,
                20260707,
                23,
                82.0,
                180,
                2202.0,
                0.0,
                2202.0,
                -2202.0,
                None,
                0.0,
                147.6,
            ),
        ],
    )


def test_snapshot_keeps_other_labels_and_quarantines_undated_labels(
    spark, lake, no_profiles
):
    rows = [
        ("2026-07-01", "idade", "99"),
        ("2026-07-01", "sono", "8"),
        ("ontem", "peso", "80"),
    ]
    labels = make_labels_df(spark, rows)

    health_days = enrich.store_health_days(lake, labels, no_profiles)
    assert rows_of(health_days, "idade", "rotulo_idade", "sono") == [(23, "99", "8")]
    assert rows_of(lake.read(tables.UNDATED_LABELS), "data_referencia") == [("ontem",)]

    health_days = enrich.store_health_days(
        lake, labels, no_profiles, other_labels=["sono"]
    )
    assert health_days.columns == [*schemas.HEALTH_DAYS.names, "sono"]

    assert enrich.store_health_days(lake, labels.limit(0), no_profiles).isEmpty()


def test_pivoted_values_are_independent_of_label_count(spark, no_profiles):
    labels = make_df(spark, schemas.LABELS, make_edge_case_tables()["notas_atributos"])
    narrow_df = enrich_health(labels, no_profiles, EDGE_CASE_LABELS[:5])
    wide_df = enrich_health(
        labels, no_profiles, [*EDGE_CASE_LABELS[:5], *map(str, range(200))]
    )
    assert len(wide_df.columns) == len(narrow_df.columns) + 200
    assert_rows_equal(wide_df.select(*narrow_df.columns), narrow_df)


def test_label_column_names_are_unique_ignoring_case():
    rng = random.Random(1)
    fragments = ["a", "A", "_", " ", ".", "`", "rotulo_", "20", "5f", "owner_id", "é"]
    labels = {"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5000)}
    names = {label_to_column_name(label).lower() for label in labels}
    assert len(names) == len(labels)
    assert all(name.isidentifier() and name not in schemas.DAY_KEY for name in names)


def test_pivots_two_thousand_labels_into_columns(spark, lake, no_profiles):
    names = [f"r{n}" for n in range(2000)]
    rows = [("2026-07-01", name, "1") for name in names] + [("2026-07-02", "r7", "")]
    labels = make_labels_df(spark, rows)
    wide_df = enrich.store_wide_labels(lake, labels)
    assert set(wide_df.columns) == {*schemas.DAY_KEY, *names}
    expected_profile = [
        ("r7", 2, 0, "", "1") if n == "r7" else (n, 1, 1, "1", "1") for n in names
    ]
    assert_rows_equal(profile_labels(wide_df), expected_profile)
    health_days = enrich.store_health_days(lake, labels, no_profiles)
    assert set(health_days.columns) == {*schemas.HEALTH_DAYS.names, *names}
    assert_rows_equal(health_days.select("r7", "r1999"), [("1", "1"), ("", None)])


def test_raises_when_labels_exceed_max_table_width(spark, lake, monkeypatch):
    monkeypatch.setattr("notelake.operators.labels.MAX_TABLE_WIDTH", 1)
    with pytest.raises(ValueError, match="labels"):
        enrich.store_wide_labels(
            lake, make_labels_df(spark, [("d", "a", "1"), ("d", "b", "2")])
        )
    assert not lake.table(tables.WIDE_LABELS).exists()


def test_weight_trend_preserves_state_across_arrow_batches(spark):
    weights = [80, 81, 800, 79, 80]
    days = [date(2026, 1, 1) + timedelta(n * n) for n in range(len(weights))]
    rows = [(str(day), "peso", str(reading)) for day, reading in zip(days, weights)]
    expected = [80.0]
    for n, reading in enumerate(weights[1:]):
        clipped_delta = max(-3, min(3, reading - expected[-1]))
        expected.append(expected[-1] + (1 - 0.9 ** (2 * n + 1)) * clipped_delta)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        trend = rows_of(
            weight.smoothed_weight_trend(make_labels_df(spark, rows)), "tendencia"
        )
    assert [value for (value,) in trend] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("reading", "flagged"),
    [
        ("77,77", 0),
        ("77,7700001", 1),
        ("77,7700000000000001", 1),
        ("063,630", 0),
        ("63,62" + "9" * 50, 1),
        ("9" * 30, 1),
    ],
)
def test_weight_is_outlier_only_beyond_ten_percent_from_median(spark, reading, flagged):
    rows = [
        (f"2026-07-0{n + 1}", "peso", text)
        for n, text in enumerate(["70,7", "70.7", reading])
    ]
    assert weight.weight_outliers(make_labels_df(spark, rows)).count() == flagged


def test_calendar_dimension_matches_sql(spark, small_data):
    assert_matches_sql(
        calendar_dimension(spark), small_data, load_statement("calendar_dimension")
    )
