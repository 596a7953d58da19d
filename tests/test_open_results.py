"""Tests for queries with no SQL equivalent: sketches against exact counts, models on holdout data."""

import math
import os
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from notelake import schemas
from notelake.learning import foods, forecast, meal_text, profiles, satisfaction
from notelake.operators.facts import lookup_food
from notelake.operators.health import extract_weight_readings
from notelake.operators.meals import enrich_meals
from notelake.queries import dashboards, predictions
from notelake.queries.sql import load_statement
from notelake.reports import population
from notelake.sources.inputs import Inputs
from tests.support import assert_rows_equal, make_df, rows_of, run_sql


def run_sql_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def test_preview_shows_only_done_tasks(spark, small_data):
    tasks = Inputs(spark, small_data).read("notas_tarefas").filter("foi_feito")
    preview = dashboards.preview_done_tasks(spark, small_data, count=50)
    preview_counts = Counter(rows_of(preview))
    done_counts = Counter(rows_of(tasks, *preview.columns))
    assert preview_counts.total() == 50
    assert preview_counts <= done_counts


def test_approx_food_reach_is_within_tolerance_and_ignores_duplicates(spark):
    items = spark.range(150_000).select(
        (F.col("id") % 50_000).alias("owner_id"),
        F.floor(F.col("id") / 50_000).cast("string").alias("data_referencia"),
        F.when(F.col("id") % 50_000 < 7, "jaca").otherwise("arroz").alias("alimento"),
    )
    reach = population.approx_food_reach(items)
    assert sorted(rows_of(reach)) == [
        (
            "arroz",
            149_979,
            pytest.approx(49_993, rel=0.05),
            pytest.approx(149_979, rel=0.05),
        ),
        ("jaca", 21, 7, 21),
    ]
    reach_with_duplicates = population.approx_food_reach(
        items.union(items).repartition(3)
    )
    assert_rows_equal(reach_with_duplicates.drop("mencoes"), reach.drop("mencoes"))


def test_frequent_foods_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 333, "arroz")
        .when(bucket < 343, "ovo")
        .when(bucket < 350, "uva")
    )
    items = spark.range(400_000).select(
        F.lit("2026-07-02").alias("data_referencia"),
        name.otherwise(F.col("id").cast("string")).alias("alimento"),
    )
    assert sorted(rows_of(population.approx_frequent_foods(items))) == [
        (202607, "arroz", pytest.approx(133_200, abs=400), 400_000),
        (202607, "ovo", pytest.approx(4000, abs=400), 400_000),
    ]


def test_intake_percentiles_have_rank_error_within_one_percent(spark, medium_data):
    days = run_sql_to_pandas(medium_data, load_statement("dated_health_fact")).query(
        "caloria_consumida > 0"
    )
    groups = days.groupby([days.mes, days.idade // 10 * 10]).caloria_consumida
    actual = rows_of(dashboards.approx_intake_percentiles(spark, medium_data))
    assert len(actual) == groups.ngroups
    for month, age_band, n, *estimates in actual:
        values = sorted(groups.get_group((month, age_band)))
        assert n == len(values)
        for p, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.fixture(scope="module")
def stored_foods(medium_data):
    return run_sql_to_pandas(medium_data, "SELECT DISTINCT * FROM d_alimento")


@pytest.fixture(scope="module")
def blinded_foods(spark, medium_data):
    """Return the food dimension with the target values of reviewed foods masked to prevent leakage."""
    target_columns = ["categoria_alimento", *schemas.NUTRIENTS]
    masked_columns = {
        name: F.when(F.col("status") != "REVISADO", F.col(name))
        for name in target_columns
    }
    return Inputs(spark, medium_data).read("d_alimento").withColumns(masked_columns)


def test_predicted_categories_match_reviews(blinded_foods, stored_foods):
    predicted = foods.predict_food_category(blinded_foods).toPandas()
    reviewed = predicted.merge(stored_foods).query("status == 'REVISADO'")
    reviewed = reviewed.dropna(subset="categoria_alimento")
    assert predicted.categoria_prevista.notna().all()
    assert (reviewed.categoria_prevista == reviewed.categoria_alimento).mean() >= 0.85


def test_nutrient_predictions_halve_mean_baseline_error(blinded_foods, stored_foods):
    predicted = (
        foods.predict_food_nutrients(blinded_foods)
        .toPandas()
        .set_index("nome_alimento")
    )
    reviewed = stored_foods.query("status == 'REVISADO'").set_index("nome_alimento")
    assert predicted.notna().all(axis=None)
    for nutrient in schemas.NUTRIENTS:
        baseline = stored_foods.query("status == 'ENRIQUECIDO'")[nutrient].mean()
        mae = (predicted[nutrient] - reviewed[nutrient]).abs().mean()
        assert mae <= 0.5 * (reviewed[nutrient] - baseline).abs().mean()


def test_satisfaction_model_beats_mean_baseline_without_label_leakage(
    spark, medium_data
):
    predicted = predictions.predict_satisfaction(spark, medium_data).toPandas()
    labeled = predicted.dropna()
    assert predicted.satisfacao_prevista.between(1, 5).all()
    rmse = np.sqrt(((labeled.satisfacao - labeled.satisfacao_prevista) ** 2).mean())
    assert rmse <= 0.8 * labeled.satisfacao.std()

    table_names = ("notas_introspeccao", "notas_tarefas", "notas_atributos")
    reflections, tasks, labels = map(Inputs(spark, medium_data).read, table_names)
    cutoff_date = predictions.PREDICT_SINCE
    training_labels = labels.filter(F.col("data_referencia") < str(cutoff_date))
    result = satisfaction.predict_satisfaction(
        reflections, tasks, training_labels, cutoff_date
    )
    expected = predicted.drop(columns="satisfacao").itertuples(index=False, name=None)
    assert_rows_equal(result.drop("satisfacao"), list(expected))


def test_forecast_follows_trend_despite_outliers_and_ignores_holdout_readings(spark):
    rng = random.Random(6)

    def make_weight_labels(holdout_multiplier: int):
        rng.seed(6)
        rows = []
        for owner, num_days in ((1, 120), (2, 20)):
            for n in range(num_days):
                weight = 90 - 0.1 * n + rng.gauss(0, 0.3)
                weight *= 10 if n in (50, 105) else holdout_multiplier if n > 105 else 1
                day = date(2026, 1, 1) + timedelta(n)
                rows.append((owner, "", str(day), "peso", f"{weight:.1f}"))
        return make_df(spark, schemas.LABELS, rows)

    result = forecast.forecast_weight(make_weight_labels(1), held_out_days=14)
    result_pdf = result.toPandas()
    assert list(result_pdf.owner_id) == [1] * 14
    assert (result_pdf.peso_previsto - result_pdf.peso_medido).abs().mean() < 0.4
    scaled_holdout_result = forecast.forecast_weight(
        make_weight_labels(2), held_out_days=14
    )
    assert_rows_equal(
        scaled_holdout_result.drop("peso_medido"), result.drop("peso_medido")
    )


@pytest.mark.parametrize(
    ("scale", "rows", "bound"), [("sf0.01", 100, 1.1), ("sf0.1", 1000, 0.95)]
)
def test_forecast_error_is_bounded_relative_to_last_value_baseline(
    spark, scale, rows, bound
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = predictions.forecast_weight(spark, data_dir)
    start_dates = result.groupBy("owner_id").agg(F.min("data").alias("start"))
    readings = extract_weight_readings(Inputs(spark, data_dir).read("notas_atributos"))
    history = readings.join(start_dates, "owner_id").filter(
        F.col("data") < F.col("start")
    )
    baseline = history.groupBy("owner_id").agg(
        F.max_by("peso", "data").alias("repeated")
    )
    eval_pdf = result.join(baseline, "owner_id").dropna().toPandas()
    errors = eval_pdf[["peso_previsto", "repeated"]].sub(eval_pdf.peso_medido, axis=0)
    forecast_error, baseline_error = errors.abs().clip(upper=3).mean()
    assert len(eval_pdf) >= rows
    assert forecast_error <= bound * baseline_error


def test_diet_profiles_match_sql_macro_shares_and_form_four_compact_clusters(
    spark, medium_data
):
    result = predictions.diet_profiles(spark, medium_data)
    shares_sql = f"""
        SELECT owner_id, p / total, g / total, c / total FROM (
            SELECT owner_id, sum(4 * proteina) AS p, sum(9 * gordura) AS g,
                   sum(4 * carboidrato) AS c, p + g + c AS total
            FROM ({load_statement("diet_fact")})
            WHERE caloria > 0 AND proteina + gordura + carboidrato IS NOT NULL
            GROUP BY owner_id HAVING count(*) >= 20 AND total > 0)"""
    expected = run_sql_to_pandas(medium_data, shares_sql).itertuples(
        index=False, name=None
    )
    assert_rows_equal(result.drop("perfil"), list(expected))

    result_pdf = result.toPandas()
    points = result_pdf.filter(like="parte_")
    centroids = points.groupby(result_pdf.perfil).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result_pdf.perfil).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("owners", [1, 6])
def test_owners_with_identical_diets_share_one_cluster(spark, owners):
    diet = [
        (owner, 20260702, 1, 1.0, 9.0, 4.0, 18.0, 144.0) for owner in range(owners)
    ] * 20
    result = profiles.diet_profiles(make_df(spark, schemas.DIET_FACT, diet))
    assert_rows_equal(result, [(owner, 0.25, 0.25, 0.5, 0) for owner in range(owners)])


def test_free_meal_text_generalizes_learned_unit_conversions_to_other_foods(spark):
    units = {
        "agua": "mililitro",
        "cafe com leite": "mililitro",
        "academia": "hora",
        "": None,
    }
    units |= dict.fromkeys(["arroz", "feijao", "aveia", "queijo", "mel"], "grama")
    units |= dict.fromkeys(["ovo", "pao de queijo", "pao france"], "unidade")
    food_rows = [
        (n, name, unit, 1, "REVISADO") for n, (name, unit) in enumerate(units.items())
    ]
    training_texts = [
        f"{25 * spoons}g de {food} + {spoons} colheres de {food}"
        for food, spoons in (("arroz", 8), ("feijao", 6), ("aveia", 2))
    ]
    expected = {
        "3 colheres de mel": [(75.0, "grama", "mel")],
        "uma colher de mel": [(25.0, "grama", "mel")],
        "arroz": [(200.0, "grama", "arroz")],
        "1,5 l de agua": [(1500.0, "mililitro", "agua")],
        "meio prato de mel": [(250.0, "grama", "mel")],
        "11⁄2 copo de agua": [(300.0, "mililitro", "agua")],
        "duas xicaras de agua": [(400.0, "mililitro", "agua")],
        "- [x] seis ovos": [(6.0, "unidade", "ovo")],
        "2 paes franceses": [(2.0, "unidade", "pao france")],
        "[academia - 30 min]": [(0.5, "hora", "academia")],
        "[passos - 10.000]": [(10000.0, "unidade", "passos")],
        "200ml descafeinado": [(200.0, "mililitro", "descafeinado")],
        "2 ovos, 90ml de cafe com leite": [
            (2.0, "unidade", "ovo"),
            (90.0, "mililitro", "cafe com leite"),
        ],
        "combinado com 2 ovos": [
            (1.0, "unidade", "combinado"),
            (2.0, "unidade", "ovo"),
        ],
        "mel - 9g com umbu": [(9.0, "grama", "mel"), (1.0, "unidade", "umbu")],
        "2 paes de queijo": [(2.0, "unidade", "pao de queijo")],
        "2 tortas de queijo": [(2.0, "unidade", "tortas de queijo")],
        " + ": [],
    }
    lines = [
        (1, "a.md", n, "", True, False, text)
        for n, text in enumerate([*expected, *training_texts])
    ]
    result = meal_text.interpret_free_meal_text(
        make_df(spark, schemas.MEALS, lines),
        make_df(spark, schemas.FOODS, food_rows * 2),
    )
    actual = rows_of(
        result.orderBy("posicao"), "ordem", "quantidade", "unidade", "alimento"
    )
    items_by_text = {
        text: [row[1:] for row in actual if row[0] == n]
        for n, text in enumerate(expected)
    }
    assert items_by_text == expected


def test_free_meal_text_leaves_fewer_unmatched_items_than_rule_based_parser(
    spark, medium_data
):
    inputs = Inputs(spark, medium_data)

    def count_unmatched(items) -> int:
        return (
            lookup_food(items, inputs.read("d_alimento"))
            .filter("nome_alimento IS NULL")
            .count()
        )

    baseline_items = enrich_meals(inputs.read("notas_nutricao"))
    model_items = predictions.interpret_free_meal_text(spark, medium_data)
    assert count_unmatched(model_items) <= 0.6 * count_unmatched(baseline_items)


def test_food_models_are_robust_to_brand_names_label_noise_and_edge_cases(spark):
    targets = {
        "queijo": ("frios", 300),
        "pao de queijo": ("padaria", 200),
        "remo": ("treino", -50),
    }
    training_rows = [
        (
            1,
            f"{food} marca{n}",
            "grama",
            100,
            "ENRIQUECIDO",
            category,
            None,
            None,
            8,
            0,
            2,
            kcal,
        )
        for food, target in targets.items()
        for n, (category, kcal) in enumerate([("errada", 9000)] + [target] * 11)
    ]
    pending_rows = [
        (2, f"{food}  marca0 nova", "grama", 50, "PENDENTE") for food in targets
    ]
    edge_case_rows = [
        (3, "", "balde", 1, "REVISADO"),
        (4, "queijo", None, 0, "PENDENTE"),
        (5, None, "grama", 100, "PENDENTE"),
        (6, "remo", "grama", 100, "pendente"),
        (7, "remo vazio", "grama", 100, "ENRIQUECIDO"),
    ]
    dimension = make_df(
        spark, schemas.FOODS, (training_rows + pending_rows + edge_case_rows) * 2
    )
    names = [name for _, name, *_ in pending_rows]

    categories = {
        name: c for name, _, c in rows_of(foods.predict_food_category(dimension))
    }
    assert categories.pop("") in {"frios", "padaria", "treino"}
    assert categories == {
        **dict(zip(names, ["frios", "padaria", "treino"])),
        "queijo": "frios",
    }

    nutrients = {
        row[0]: row[2:] for row in rows_of(foods.predict_food_nutrients(dimension))
    }
    assert None not in nutrients.pop("")
    assert nutrients == {
        name: (4, 0, 1, kcal) for name, kcal in zip(names, [150, 100, -25])
    }


def test_satisfaction_model_learns_from_text_and_handles_null_and_duplicate_notes(
    spark,
):
    training_notes = [
        ("2026-01-01", "dia otimo 😀", "5"),
        ("2026-01-02", "dia pessimo", "1"),
    ] * 10
    training_notes += [("2026-01-03", "pessimo", "10"), ("ontem", "pessimo", "5")] * 10
    holdout_notes = [
        ("2026-07-01", *note)
        for note in [("otimo 😀", "1"), (None, ""), ("pessimo", "2")]
    ]
    rows = [(n, "a.md", *note) for n, note in enumerate(holdout_notes + training_notes)]
    result = satisfaction.predict_satisfaction(
        make_df(spark, schemas.REFLECTIONS, [row[:4] for row in rows] * 2),
        schemas.create_empty_df(spark, schemas.TASKS),
        make_df(
            spark,
            schemas.LABELS,
            [(*row[:3], "satisfacao", row[4]) for row in rows] * 2,
        ),
        date(2026, 7, 1),
    )
    scores, (positive_pred, no_text_pred, negative_pred) = zip(
        *(row[2:] for row in sorted(rows_of(result)))
    )
    assert scores == (1, None, 2)
    assert 1 <= negative_pred < 1.5 < no_text_pred < 4.5 < positive_pred <= 5


def test_satisfaction_model_uses_rare_predictive_word_in_large_vocabulary(spark):
    filler_words = [
        "".join(letters) for letters in product("abcdefghijklmnopqrstuvw", repeat=4)
    ]
    notes = [
        ("2026-01-01", " ".join(filler_words[n % 50 :: 50]), "3") for n in range(300)
    ]
    notes += [("2026-01-02", "radiante", "5")] * 5 + [("2026-01-03", "", "3")] * 50
    notes += [("2026-07-01", "radiante", "")]
    rows = [(n, "a.md", *note) for n, note in enumerate(notes)]
    result = satisfaction.predict_satisfaction(
        make_df(spark, schemas.REFLECTIONS, [row[:4] for row in rows]),
        schemas.create_empty_df(spark, schemas.TASKS),
        make_df(
            spark, schemas.LABELS, [(*row[:3], "satisfacao", row[4]) for row in rows]
        ),
        date(2026, 7, 1),
    )
    assert result.first().satisfacao_prevista > 4.5


def test_free_meal_text_matches_human_annotations(spark, medium_data):
    """The model receives only the raw texts; their annotations are held out for evaluation."""
    annotated = (
        spark.read.parquet(f"{medium_data}/itens_anotados.parquet").dropna().distinct()
    )
    ground_truth = {row[0]: row[1:] for row in rows_of(annotated.drop("anotado_em"))}
    lines = [
        (item_id, "a.md", 0, "a", True, False, text)
        for item_id, (text, *_) in ground_truth.items()
    ]
    meals = make_df(spark, schemas.MEALS, lines)
    dimension = Inputs(spark, medium_data).read("d_alimento")

    def compute_accuracy(parsed_items) -> float:
        actual = rows_of(parsed_items, "owner_id", "quantidade", "unidade", "alimento")
        correct_ids = {
            item_id
            for item_id, quantity, unit, food in actual
            if ground_truth[item_id][1:]
            == (pytest.approx(float(quantity), rel=0.1), unit, food)
        }
        return len(correct_ids) / len(ground_truth)

    model_accuracy = compute_accuracy(
        meal_text.interpret_free_meal_text(meals, dimension)
    )
    baseline_accuracy = compute_accuracy(enrich_meals(meals))
    assert model_accuracy > max(0.75, baseline_accuracy + 0.05)


def test_intake_percentiles_stay_accurate_when_group_exceeds_sketch_capacity(spark):
    days = spark.range(-10, 100_001).select(
        F.lit(20260702).alias("data_referencia"),
        F.lit(29).alias("idade"),
        F.col("id").cast("double").alias("caloria_consumida"),
    )
    negative_age_days = days.withColumn("idade", F.lit(-1))
    (actual,) = rows_of(
        population.approx_intake_percentiles(days.union(negative_age_days))
    )
    assert actual[:3] == (202607, 20, 100_000)
    assert actual[3:] == pytest.approx((10_000, 50_000, 90_000), abs=1000)
