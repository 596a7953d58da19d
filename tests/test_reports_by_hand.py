"""Report tests with hand-computed results, covering ties, window boundaries, nulls and duplicates."""

import json
from datetime import date, timedelta

import pytest

from notelake import schemas
from notelake.cli import get_query_functions
from notelake.reports import goals
from tests.odd_tables import make_estimate
from tests.support import assert_rows_equal, make_df, utc, write_inputs

MONDAY = date(2026, 6, 1)
FOODS = [
    (1, "arroz", "grama", 100, "REVISADO", "cereal", None, None, 2, 0, 30, 100),
    (1, "arroz", "grama", 100, "REVISADO", "cereal", None, None, 2, 0, 30, 100),
    (1, "ovo", "unidade", 1, "ENRIQUECIDO", None, None, "Alto", None, 5, 0, 50),
    (
        3,
        "academia",
        "hora",
        1,
        "ENRIQUECIDO",
        "exercicio",
        None,
        "Baixo",
        0,
        0,
        0,
        -300,
    ),
    (4, "jaca", "grama", 100, "PENDENTE"),
    (5, "sal", "grama", 0, "PENDENTE", None, None, None, 0, 0, 0, 1),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, items=(), labels=(), tasks=(), foods=FOODS, **extra_tables):
        tables = {"notas_nutricao_enriquecida": items, "notas_atributos": labels}
        data_dir = write_inputs(
            tmp_path, notas_tarefas=tasks, d_alimento=foods, **tables, **extra_tables
        )
        return get_query_functions()[name](spark, data_dir)

    return run_report


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def key(offset: int) -> int:
    return int(f"{day(offset):%Y%m%d}")


def format_day(ref_day: int | str) -> str:
    return ref_day if isinstance(ref_day, str) else str(day(ref_day))


def item(ref_day, food, quantity="100", unit="grama", owner=1):
    return (owner, format_day(ref_day), False, False, quantity, unit, food)


def make_label(ref_day, name, value, owner=1, file="a.md"):
    return (owner, f"{format_day(ref_day)}.{file}", format_day(ref_day), name, value)


def make_task(ref_day, text, is_done, position=0, category="casa"):
    return (
        1,
        f"{format_day(ref_day)}.md",
        position,
        format_day(ref_day),
        is_done,
        category,
        text,
    )


def make_health_fact_df(spark, columns: str, *rows):
    """Build a health fact DataFrame from (owner, day offset, *values) tuples for the given columns."""
    names = ["owner_id", "data_referencia", *columns.split()]
    records = [
        dict(zip(names, (owner, key(offset), *values)))
        for owner, offset, *values in rows
    ]
    return make_df(spark, schemas.HEALTH_FACT, records)


def test_protein_adherence(spark):
    eligible = [
        (1, 0, 1, 100, 100),
        (1, 1, 1, 130, 100),
        (1, 29, 1, 70, 130),
        (1, 30, 1, 0, 90),
    ]
    excluded = [(1, 2, 0, 500, 100), (1, 3, 1, 500, None), (2, 0, 0, 0, 100)]
    days = make_health_fact_df(
        spark,
        "caloria_consumida proteina_consumida meta_proteina",
        *eligible,
        *excluded,
    )
    expected = [
        (1, 202606, 3, 2, 100.0, 110.0, 20.0),
        (1, 202607, 1, 0, 0.0, 90.0, 90.0),
    ]
    assert_rows_equal(goals.protein_adherence(days), expected)


def test_protein_goal_streaks(spark):
    met = [(1, offset, 100, 100) for offset in (-2, -1, 0, 2, 4, 6)] + [
        (2, 7, 101, 100)
    ]
    missed = [(1, 1, 99.99, 100), (1, 3, 9, None)]
    days = make_health_fact_df(spark, "proteina_consumida meta_proteina", *met, *missed)
    one_day_streaks = [(1, day(n), day(n), 1) for n in (2, 4, 6)] + [
        (2, day(7), day(7), 1)
    ]
    assert_rows_equal(
        goals.protein_goal_streaks(days), [(1, day(-2), day(0), 3), *one_day_streaks]
    )


def test_calorie_goal_adherence(spark):
    surpluses = [-300.01, -300, 0, 0.01, 300, 300.01, None]
    logged_days = [
        (owner, n, 1, value)
        for owner in range(1, 5)
        for n, value in enumerate(surpluses)
    ]
    days = make_health_fact_df(
        spark, "caloria_consumida caloria_superavit", *logged_days, (1, 9, 0, -2000)
    )
    profiles = [
        (1, None, None, "Cutting"),
        (2, None, None, "bulking"),
        (3, None, None, "manter"),
    ]
    assert_rows_equal(
        goals.calorie_goal_adherence(days, make_df(spark, schemas.PROFILES, profiles)),
        [
            (1, 202606, "cutting", 1, 2, 3, 0.005),
            (2, 202606, "bulking", 2, 3, 1, 0.005),
        ],
    )


def test_rolling_energy_balance(spark):
    rows = [(1, 0, 1000, 80, -100), (1, 6, 2000, None, None), (1, 7, 0, 70, -999)]
    rows += [(1, 27, 3000, 60, 50), (1, 28, 4000, 62, 5), (2, 28, 0, None, None)]
    days = make_health_fact_df(spark, "caloria_consumida peso caloria_superavit", *rows)
    assert_rows_equal(
        goals.rolling_energy_balance(days),
        [
            (1, key(0), 1, 1000.0, 1000.0, 80.0, -100.0),
            (1, key(6), 2, 1500.0, 1500.0, 80.0, -100.0),
            (1, key(7), 1, 2000.0, 1500.0, 70.0, -100.0),
            (1, key(27), 1, 3000.0, 2000.0, 60.0, -50.0),
            (1, key(28), 2, 3500.0, 3000.0, 61.0, -45.0),
            (2, key(28), 0, None, None, None, None),
        ],
    )


def test_weight_response(spark):
    """In the test data, the weekly weight change is surplus / 500 + 1 kg."""
    weeks = [(80, 0), (81, 500), (83, -1000), (82, 1000), (85, 7)]
    rows = [
        (
            owner,
            7 * week + weekday,
            1,
            weight + noise,
            (surplus if owner != 2 else 5) + noise,
        )
        for owner, num_weeks in ((1, 5), (2, 5), (3, 4))
        for week, (weight, surplus) in enumerate(weeks[:num_weeks])
        for weekday, noise in ((0, -1), (3, 0), (6, 700))
    ]
    incomplete_week = [(1, 35, 1, 10, 0), (1, 36, 1, 10, 0), (1, 37, 0, 10, 0)]
    days = make_health_fact_df(
        spark, "caloria_consumida peso caloria_superavit", *rows, *incomplete_week
    )
    assert_rows_equal(goals.weight_response(days), [(1, 4, 0.002, 1.0)])


def test_lean_mass_trend(report):
    body_fat_labels = [
        make_label(0, "gordura corporal", "10%"),
        make_label(4, "gordura corporal", "30,0"),
    ]
    other_labels = [
        make_label(-1, "peso", "100"),
        make_label(1, "sono", "7"),
        make_label(70, "gordura corporal", "?"),
    ]
    assert_rows_equal(
        report("lean_mass_trend", labels=body_fat_labels * 2 + other_labels),
        [
            (1, 202606, 3, 100.0, 55 / 3, 245 / 3, None),
            (1, 202608, 1, 100.0, 30.0, 70.0, 245 / 3),
        ],
    )


def test_daily_weight_series(report):
    readings = [
        make_label(-1, "peso", "80"),
        make_label(2, "peso", "83,0"),
        make_label(2, "peso", "100", 1, "b"),
    ]
    excluded = [
        make_label(0, "peso", "90kg"),
        make_label("1999-12-31", "peso", "7"),
        make_label(5, "sono", "8"),
    ]
    assert_rows_equal(
        report("daily_weight_series", labels=readings * 2 + excluded),
        [(1, day(n), 81.0 + n, n in (-1, 2)) for n in range(-1, 3)],
    )


def test_weekly_exercise(report):
    gym_items = [item(0, "academia", "0.50", "hora")] * 2 + [
        item(6, "academia", "2", "hora")
    ]
    other_items = [
        item(3, "academia", "30", "unidade"),
        item(7, "arroz"),
        item("2026-02-30", "arroz"),
    ]
    expected = [(1, day(0), 3, 2, 900.0, 3.0), (1, day(7), 1, 0, 0.0, 0.0)]
    assert_rows_equal(report("weekly_exercise", gym_items + other_items), expected)


def test_top_calorie_foods(report):
    snacks = [(9, name, "grama", 100, "REVISADO", *[None] * 6, 100) for name in "bcdef"]
    items = (
        [item(0, "arroz")] * 2
        + [item(29, name) for name in "bcde"]
        + [item(1, "f", "100.004")]
    )
    items += [item(1, "academia", "1", "hora"), item(30, "ovo", "1", "unidade")]
    tied_rows = [
        (1, 202606, n, name, 1, 100.0, 100 / 700.004)
        for n, name in enumerate("bcde", 2)
    ]
    top_rows = [
        (1, 202606, 1, "arroz", 2, 200.0, 200 / 700.004),
        (1, 202607, 1, "ovo", 1, 50.0, 1.0),
    ]
    assert_rows_equal(
        report("top_calorie_foods", items, foods=FOODS + snacks), top_rows + tied_rows
    )


def test_category_macro_rollup(report):
    items = [item(-1, "arroz"), item(0, "arroz"), item(30, "arroz", owner=2)]
    items += [item(0, "ovo", "1", "unidade"), item(0, "academia", "1", "hora")]
    levels = [
        ("mes", 2026, 2, 6),
        ("trimestre", 2026, 2, None),
        ("ano", 2026, None, None),
    ]
    levels += [("total", None, None, None)]
    egg_rows = [(None, *level, 1, 1, None, 5.0, 0.0, 50.0) for level in levels]
    levels += [("mes", 2026, 2, 5), ("mes", 2026, 3, 7), ("trimestre", 2026, 3, None)]
    counts = [(1, 1), (2, 1), (3, 2), (3, 2), (1, 1), (1, 1), (1, 1)]
    rice_rows = [
        ("cereal", *level, n, num_owners, 2.0 * n, 0.0, 30.0 * n, 100.0 * n)
        for level, (n, num_owners) in zip(levels, counts)
    ]
    assert_rows_equal(report("category_macro_rollup", items), egg_rows + rice_rows)


def test_frequent_food_sets(report):
    """An itemset must appear in at least 2 of the 100 baskets to meet minimum support."""
    baskets = ["abcc", "abc", "ab", "ad", *["z"] * 96]
    items = [
        item(0, name, owner=owner)
        for owner, basket in enumerate(baskets)
        for name in basket
    ]
    items += [item(1, None), item("ontem", "a"), item("ontem", "d")]
    assert_rows_equal(
        report("frequent_food_sets", items),
        [
            ("a + b", 2, 3, 0.03, 25.0),
            ("a + c", 2, 2, 0.02, 25.0),
            ("b + c", 2, 2, 0.02, 100 / 3),
            ("a + b + c", 3, 2, 0.02, 2500 / 3),
        ],
    )


def test_task_completion(report):
    tasks = [make_task(0, "varrer ++", True)] * 2 + [
        make_task(0, "varrer ++", True, position=1)
    ]
    tasks += [
        make_task(6, "lavar +++", False),
        make_task(6, "ler c++", True, position=1),
    ]
    tasks += [
        make_task(7, "ler", False, category=""),
        make_task("2026-6-01", "ler", True),
    ]
    expected = [(1, day(0), "casa", 4, 3, 0.75, 4), (1, day(7), "", 1, 0, 0.0, 0)]
    assert_rows_equal(report("task_completion", tasks=tasks), expected)


def test_task_carry_over(report):
    tasks = [make_task(0, "ler +", False)] * 2 + [
        make_task(1, "ler", False),
        make_task(400, "ler ++", True),
    ]
    tasks += [make_task(400, "ler", False, position=1), make_task(401, "ler", False)]
    tasks += [make_task(2, "ler", True, category="estudo")]
    spans = [(day(0), day(400), 400), (day(1), day(400), 399), (day(401), None, None)]
    expected = [(1, "casa", "ler", *span) for span in spans]
    assert_rows_equal(report("task_carry_over", tasks=tasks), expected)


def test_satisfaction_drivers(report):
    labels = [
        make_label(n, "satisfacao", "15"[n % 2], owner)
        for owner in (1, 2)
        for n in range(11 - owner)
    ]
    labels += [make_label(10, "satisfacao", "4.0", owner) for owner in (1, 2)]
    tasks = [make_task(n, "ler", n % 2 == 1) for n in range(11)] + [
        make_task(1, "ler", True)
    ]
    items = [item(n, "arroz") for n in range(0, 10, 2)]
    correlations = {
        "tarefas_feitas": 1.0,
        "caloria_consumida": -1.0,
        "horas_academia": None,
    }
    expected = [
        (1, factor, 10, correlation) for factor, correlation in correlations.items()
    ]
    assert_rows_equal(report("satisfaction_drivers", items, labels, tasks), expected)


def test_review_queue(report):
    items = [item(0, "ovo")] * 2 + [
        item(0, "jaca"),
        item(0, "jaca", unit=None, owner=2),
    ]
    items += [item(0, "arroz")] * 3 + [item(0, "academia"), item(0, None)]
    conflicts = [(None, "ovo", unit) for unit in ("grama", "grama", "fatia", None)]
    assert_rows_equal(
        report("review_queue", items, dlq_alimento=conflicts),
        [(1, "jaca", "PENDENTE", 2, 2, 0), (2, "ovo", "ENRIQUECIDO", 2, 1, 2)],
    )


def test_estimate_accuracy(report):
    estimates = [make_estimate(1, caloria=c) for c in (-120, -121, -100)] + [
        make_estimate(2),
        make_estimate(3),
    ]
    responses = [(1, utc(2026, 6, 1), None, json.dumps(estimates))] * 2
    calories = [(1, 1, 5), (2, 1, -100), (3, 2, 140), (4, 2, None)]
    reviews = [
        (n, food_id, utc(2026, 1, 1), *[None] * 5, value)
        for n, food_id, value in calories
    ] * 2
    result = report(
        "estimate_accuracy", respostas_estimativa=responses, revisoes_alimento=reviews
    )
    assert_rows_equal(result, [(None, "Medio", 3, 41 / 3, 21, 2)])


def test_nutrient_coverage(report):
    items = [
        item(0, name)
        for name in ("arroz", "arroz", "jaca", "sal", "Arroz", None, "ovo")
    ]
    items += [item(29, "arroz", unit=None), item("20260601", "arroz")]
    assert_rows_equal(
        report("nutrient_coverage", items),
        [
            (202606, "coberto", 2, 1, 0.25),
            (202606, "sem_nutrientes", 2, 2, 0.25),
            (202606, "outra_unidade", 2, 2, 0.25),
            (202606, "desconhecido", 1, 1, 0.125),
            (202606, "sem_nome", 1, 0, 0.125),
            (None, "coberto", 1, 1, 1.0),
        ],
    )


def test_canonical_unit_drift(report):
    units_by_food = {
        "arroz": ["grama", "fatia"],
        "ovo": [None, "l", "hora"],
        "jaca": [None, None, "grama"],
    }
    items = [
        item(0, food, unit=unit)
        for food, used_units in units_by_food.items()
        for unit in used_units
    ]
    expected = [("ovo", "unidade", 0, "hora", 1), ("jaca", "grama", 1, None, 2)]
    assert_rows_equal(report("canonical_unit_drift", items), expected)


def test_suggest_unit_factors(report):
    portions = {
        "grama": "90 100 150 200 9000",
        "fatia": "1 1 2 3 4 4",
        "l": "1 1 1 1 0 nan",
    }
    items = [
        item(0, "arroz", q, unit)
        for unit, quantities in portions.items()
        for q in quantities.split()
    ]
    expected = [("arroz", "fatia", "grama", 6, 2.5, 150.0, 60.0)]
    assert_rows_equal(
        report("suggest_unit_factors", items + [item(0, "ovo")] * 5), expected
    )


def test_distinct_units(report):
    units = {
        "grama": 100,
        "mililitro": 100,
        "hora": 1,
        "Grama": None,
        "kgrama": None,
        None: None,
    }
    items = [item(0, "arroz", unit=unit) for unit in units] * 2
    assert_rows_equal(report("distinct_units", items), list(units.items()))


def test_orphan_meal_days(report):
    items = [item(0, "arroz"), item("20260601", "arroz"), item("ontem", "arroz")]
    items += [item(1, "arroz")] * 2 + [
        item(1, "academia", "1", "hora"),
        item(0, "jaca", owner=2),
    ]
    labels = [
        make_label(0, "sono", ""),
        make_label("20260602", "sono", ""),
        make_label("2026-02-30", "sono", ""),
    ]
    assert_rows_equal(
        report("orphan_meal_days", [*items, item("2026-02-30", "arroz")], labels),
        [(1, key(1), 3, 200.0), (2, key(0), 1, 0.0), (1, 20260230, 1, 100.0)],
    )


def test_bronze_audit(report):
    labels = [make_label(0, "peso", "80")] * 3 + [
        make_label(0, "peso", "80", 1, "b"),
        make_label(1, "sono", ""),
    ]
    labels += [
        make_label("2026-13-01", "sono", "", file=file) for file in ("a.md", "b.md")
    ]
    result = report(
        "bronze_audit", labels=labels, notas_introspeccao=[(2, "x.md", "x", None)] * 2
    )
    labels_audit_row = ("notas_atributos", 1, 7, 2, 5, 2, 1, day(1))
    assert_rows_equal(
        result, [labels_audit_row, ("notas_introspeccao", 2, 2, 1, 1, 2, 0, None)]
    )


def test_calendar_coverage(report):
    labels = [
        make_label(0, name, "", owner) for name in ("peso", "sono") for owner in (1, 2)
    ]
    items = [item("2050-12-31", "arroz")] * 2 + [
        item("2051-01-01", "ovo"),
        item("20260601", "ovo"),
    ]
    coverage = report("calendar_coverage", items, labels)
    owner_counts = coverage.select("data", "donos_com_rotulo", "donos_com_refeicao")
    assert (
        owner_counts.filter("donos_com_rotulo + donos_com_refeicao = 0").count()
        == 18_626
    )
    active_days = owner_counts.filter("donos_com_rotulo + donos_com_refeicao > 0")
    assert_rows_equal(active_days, [(day(0), 2, 0), (date(2050, 12, 31), 0, 1)])


def test_meal_pattern_usage(report):
    lines = [
        "50g de mel + 100g de arroz + 50g de mel",
        "2 ovos + 1 uva + corrida - 5 + cha",
    ]
    meals = [(1, "a.md", n, "a", True, False, line) for n, line in enumerate(lines)]
    meals.append((1, "a.md", 2, "a", False, False, "bolo"))
    assert_rows_equal(
        report("meal_pattern_usage", notas_nutricao=meals),
        [
            ("quantidade_unidade_alimento", "g", 3, 2, "50g de mel"),
            ("quantidade_alimento", "un", 2, 2, "1 uva"),
            ("alimento_quantidade", None, 1, 1, "corrida - 5"),
            ("alimento", "un", 1, 1, "cha"),
        ],
    )
