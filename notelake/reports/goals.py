"""Calorie and protein goal adherence reports. `health` is always the health fact table.

It has one row per owner and day, so the calendar bounds the input to every window and median here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.columns import map_lookup
from notelake.functions.dates import date_key_to_date, date_key_to_month_key, week_start
from notelake.operators.ranking import with_position
from notelake.schemas import DAY_KEY

# Maximum daily deficit when cutting, or surplus when bulking, in kcal.
CALORIE_MARGIN = 300


def _day() -> Column:
    return date_key_to_date(F.col("data_referencia"))


def _month() -> Column:
    return date_key_to_month_key(F.col("data_referencia")).alias("mes")


def _has_logged_food() -> Column:
    """Check whether the day has logged food. Zero calories means missing data, not zero intake."""
    return F.col("caloria_consumida") > 0


def _meets_protein_goal() -> Column:
    return F.col("proteina_consumida") >= F.col("meta_proteina")


def health_history(health: DataFrame) -> DataFrame:
    """Return the full health fact with a global row number in `posicao`, newest day first."""
    return with_position(health, F.desc("data_referencia"), "owner_id")


def calorie_targets(health: DataFrame, margin: int = CALORIE_MARGIN) -> DataFrame:
    """Compute the daily calorie targets for cutting and bulking."""
    return health.select(
        *DAY_KEY,
        "caloria_total",
        "caloria_consumida",
        (F.col("caloria_total") - margin).alias("meta_caloria_deficit"),
        (F.col("caloria_total") + margin).alias("meta_caloria_superavit"),
    )


def protein_adherence(health: DataFrame) -> DataFrame:
    """Compute logged days meeting the protein goal and the mean shortfall, per owner and month."""
    shortfall = F.greatest(
        F.col("meta_proteina") - F.col("proteina_consumida"), F.lit(0.0)
    )
    return (
        health.filter(_has_logged_food() & F.col("meta_proteina").isNotNull())
        .groupBy("owner_id", _month())
        .agg(
            F.count("*").alias("dias"),
            F.count_if(_meets_protein_goal()).alias("dias_na_meta"),
            F.avg("proteina_consumida").alias("proteina_media"),
            F.avg("meta_proteina").alias("meta_media"),
            F.avg(shortfall).alias("falta_media"),
        )
    )


def protein_goal_streaks(health: DataFrame) -> DataFrame:
    """Return each streak of consecutive calendar days on which an owner met the protein goal."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its id.
    row_number = F.row_number().over(Window.partitionBy("owner_id").orderBy("data"))
    return (
        health.filter(_meets_protein_goal())
        .select("owner_id", _day().alias("data"))
        .withColumn("run", F.unix_date("data") - row_number)
        .groupBy("owner_id", "run")
        .agg(
            F.min("data").alias("inicio"),
            F.max("data").alias("fim"),
            F.count("*").alias("dias"),
        )
        .drop("run")
    )


def calorie_goal_adherence(
    health: DataFrame, profiles: DataFrame, margin: int = CALORIE_MARGIN
) -> DataFrame:
    """Count logged days below, within and above the target calorie range, per owner and month."""
    goals = (
        profiles.select("owner_id", F.lower("objetivo").alias("objetivo"))
        .withColumn(
            "floor", map_lookup(F.col("objetivo"), {"cutting": -margin, "bulking": 0})
        )
        .filter(F.col("floor").isNotNull())
    )
    surplus = F.col("caloria_superavit")
    lower_bound = F.col("floor")
    return (
        health.filter(_has_logged_food() & surplus.isNotNull())
        .join(goals, "owner_id")
        .groupBy("owner_id", _month(), "objetivo")
        .agg(
            F.count_if(surplus < lower_bound).alias("dias_abaixo"),
            F.count_if(surplus.between(lower_bound, lower_bound + margin)).alias(
                "dias_na_faixa"
            ),
            F.count_if(surplus > lower_bound + margin).alias("dias_acima"),
            F.median(surplus).alias("superavit_mediano"),
        )
    )


def rolling_energy_balance(health: DataFrame) -> DataFrame:
    """Compute trailing means over 7 and 28 calendar days, and cumulative surplus on logged days."""
    owner_window = Window.partitionBy("owner_id").orderBy("day")
    window_7d = owner_window.rangeBetween(-6, 0)
    window_28d = owner_window.rangeBetween(-27, 0)
    calories_consumed = F.when(_has_logged_food(), F.col("caloria_consumida"))
    surplus = F.when(_has_logged_food(), F.col("caloria_superavit"))
    return health.withColumn("day", F.unix_date(_day())).select(
        *DAY_KEY,
        F.count(calories_consumed).over(window_7d).alias("dias_7d"),
        F.avg(calories_consumed).over(window_7d).alias("consumida_7d"),
        F.avg(calories_consumed).over(window_28d).alias("consumida_28d"),
        F.avg("peso").over(window_7d).alias("peso_7d"),
        F.sum(surplus).over(owner_window).alias("superavit_acumulado"),
    )


def weight_response(
    health: DataFrame, min_days: int = 3, min_weeks: int = 4
) -> DataFrame:
    """Fit a linear regression of next week's weight change on weekly calorie surplus, per owner.

    Weeks are aggregated with medians, so a mistyped weight or portion doesn't distort the fit.
    """
    # The mean of two rounded values has three decimals; rounding keeps equal medians equal.
    weekly_medians = (
        health.filter(_has_logged_food() & F.col("peso").isNotNull())
        .groupBy("owner_id", week_start(_day()).alias("semana"))
        .agg(
            F.count("*").alias("dias"),
            F.median("peso").alias("peso"),
            F.round(F.median("caloria_superavit"), 3).alias("surplus"),
        )
        .filter(F.col("dias") >= min_days)
    )
    owner_window = Window.partitionBy("owner_id").orderBy("semana")
    return (
        weekly_medians.withColumn(
            "next", F.lead(F.struct("semana", "peso")).over(owner_window)
        )
        .filter(F.datediff("next.semana", "semana") == 7)
        .withColumn("change", F.col("next.peso") - F.col("peso"))
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("semanas"),
            F.round(F.regr_slope("change", "surplus"), 10).alias("inclinacao"),
            F.round(F.regr_intercept("change", "surplus"), 10).alias("intercepto"),
            (F.min("surplus") < F.max("surplus")).alias("varies"),
        )
        .filter((F.col("semanas") >= min_weeks) & F.col("varies"))
        .drop("varies")
    )
