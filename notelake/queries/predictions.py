"""Entry points for machine learning predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notelake.learning import foods, forecast, meal_text, profiles, satisfaction
from notelake.operators.skew import repartition_scan
from notelake.queries.derived import load_diet_items
from notelake.sources.inputs import Inputs

PREDICT_SINCE = date(2026, 7, 1)


def predict_food_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each pending and reviewed food, training on the estimated foods."""
    return foods.predict_food_category(Inputs(spark, data_dir).read("d_alimento"))


def predict_food_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nutrients for each pending and reviewed food, training on the estimated foods."""
    return foods.predict_food_nutrients(Inputs(spark, data_dir).read("d_alimento"))


def predict_satisfaction(
    spark: SparkSession, data_dir: str, since: date = PREDICT_SINCE
) -> DataFrame:
    """Predict satisfaction for each note from `since` onwards, training on earlier notes."""
    table_names = ("notas_introspeccao", "notas_tarefas", "notas_atributos")
    return satisfaction.predict_satisfaction(
        *map(Inputs(spark, data_dir).read, table_names), since
    )


def forecast_weight(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Hold out each owner's last `horizon_days` days and return forecast and actual weights."""
    labels = Inputs(spark, data_dir).read("notas_atributos")
    return forecast.forecast_weight(
        labels, horizon=horizon_days, held_out_days=horizon_days
    )


def diet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into four clusters by share of energy from protein, fat and carbohydrate."""
    return profiles.diet_profiles(load_diet_items(Inputs(spark, data_dir)))


def interpret_free_meal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely parse of each meal item, including those the fixed patterns misread."""
    inputs = Inputs(spark, data_dir)
    lines = repartition_scan(inputs.read("notas_nutricao"))
    return meal_text.interpret_free_meal_text(lines, inputs.read("d_alimento"))
