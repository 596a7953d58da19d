"""Dashboard queries for owners' diet, goals, weight and routine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from notelake.operators import facts, food_sets
from notelake.queries.derived import (
    load_diet_items,
    load_diet_items_for_days,
    health_days,
    health_fact,
)
from notelake.reports import diet, goals, population, routine, weight
from notelake.sources.inputs import Inputs

DETAIL_DAYS = (20260605, 20260708, 20260713)


def daily_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net protein, fat, carbohydrate and calories per owner and day, newest first."""
    return diet.daily_macros(load_diet_items(Inputs(spark, data_dir)))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum calorie and protein intake, calories burnt and gym hours per day, labelled or not."""
    return facts.compute_daily_totals(load_diet_items(Inputs(spark, data_dir)))


def diet_detail(
    spark: SparkSession, data_dir: str, days: Sequence[int] = DETAIL_DAYS
) -> DataFrame:
    """Return the items for the given days with their food names and nutrients, newest first."""
    return diet.diet_detail(load_diet_items_for_days(Inputs(spark, data_dir), days))


def latest_meals(spark: SparkSession, data_dir: str, count: int = 1000) -> DataFrame:
    """Return the most recent completed meal lines."""
    return diet.latest_meals(Inputs(spark, data_dir).read("notas_nutricao"), count)


def weekly_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active days, calories burnt and gym hours per week."""
    return diet.weekly_exercise(load_diet_items(Inputs(spark, data_dir)))


def top_calorie_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foods by calorie intake per owner and month."""
    return diet.top_calorie_foods(load_diet_items(Inputs(spark, data_dir)))


def category_macro_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up nutrient intake per food category by month, quarter, year and overall."""
    return diet.category_macro_rollup(load_diet_items(Inputs(spark, data_dir)))


def health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all health fact rows with a global row number, newest day first."""
    return goals.health_history(health_fact(Inputs(spark, data_dir)))


def calorie_targets(
    spark: SparkSession, data_dir: str, margin: int = goals.CALORIE_MARGIN
) -> DataFrame:
    """Return daily calorie targets for cutting and bulking."""
    return goals.calorie_targets(health_fact(Inputs(spark, data_dir)), margin)


def protein_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days meeting the protein goal and the mean shortfall per month."""
    return goals.protein_adherence(health_fact(Inputs(spark, data_dir)))


def protein_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's streaks of consecutive days meeting the protein goal."""
    return goals.protein_goal_streaks(health_fact(Inputs(spark, data_dir)))


def calorie_goal_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days below, within and above each owner's target calorie range per month."""
    inputs = Inputs(spark, data_dir)
    return goals.calorie_goal_adherence(health_fact(inputs), inputs.read("perfis"))


def rolling_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7- and 28-day means and the cumulative calorie surplus for history charts."""
    return goals.rolling_energy_balance(health_fact(Inputs(spark, data_dir)))


def weight_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each owner's weekly weight change relates to the logged calorie surplus."""
    return goals.weight_response(health_fact(Inputs(spark, data_dir)))


def lean_mass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly lean mass alongside the previous month's value."""
    return weight.lean_mass_trend(Inputs(spark, data_dir).read("notas_atributos"))


def daily_weight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily weight series between each owner's first and last reading."""
    return weight.daily_weight_series(Inputs(spark, data_dir).read("notas_atributos"))


def smoothed_weight_trend(
    spark: SparkSession, data_dir: str, decay: float = 0.9, limit: float = 3.0
) -> DataFrame:
    """Return each weight reading with a smoothed trend that is robust to isolated outliers."""
    labels = Inputs(spark, data_dir).read("notas_atributos")
    return weight.smoothed_weight_trend(labels, decay, limit)


def preview_done_tasks(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Preview up to `count` arbitrary completed tasks."""
    return routine.preview_done_tasks(
        Inputs(spark, data_dir).read("notas_tarefas"), count
    )


def task_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listed tasks, completed tasks and effort per owner, week and category."""
    return routine.task_completion(Inputs(spark, data_dir).read("notas_tarefas"))


def task_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's unfinished tasks with their eventual completion date."""
    return routine.task_carry_over(Inputs(spark, data_dir).read("notas_tarefas"))


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each owner's satisfaction with completed tasks, gym hours and calorie intake."""
    inputs = Inputs(spark, data_dir)
    return routine.satisfaction_drivers(
        health_days(inputs), load_diet_items(inputs), inputs.read("notas_tarefas")
    )


def frequent_food_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four foods and exercises that co-occur on at least 2% of days."""
    return food_sets.frequent_food_sets(
        Inputs(spark, data_dir).read("notas_nutricao_enriquecida")
    )


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of owners and owner-days for each food."""
    return population.approx_food_reach(
        Inputs(spark, data_dir).read("notas_nutricao_enriquecida")
    )


def approx_intake_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily calorie percentiles by month and age band, for peer comparison."""
    return population.approx_intake_percentiles(health_fact(Inputs(spark, data_dir)))


def approx_frequent_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foods that account for at least 1% of each month's items."""
    items = Inputs(spark, data_dir).read("notas_nutricao_enriquecida")
    return population.approx_frequent_foods(items)
