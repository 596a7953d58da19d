"""Food intake and exercise reports. `diet` is always the result of `facts.build_diet_items`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.columns import with_required_column
from notelake.functions.dates import calendar_day, to_month_key, week_start
from notelake.functions.numbers import round_measure
from notelake.operators.facts import sum_activity_hours, sum_exercise_calories
from notelake.operators.labels import filter_valid_dates
from notelake.operators.meals import filter_done
from notelake.operators.ranking import first_per_group, get_top_n
from notelake.operators.skew import join_hot_keys
from notelake.schemas import DAY_KEY, NOTE_KEY, NUTRIENTS

BALANCE_COLUMNS = [
    "peso",
    "caloria_consumida",
    "caloria_total",
    "caloria_superavit",
    "horas_academia",
    "proteina_consumida",
    "meta_proteina",
]


def _nutrient_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in NUTRIENTS]


def _with_calendar_date(diet: DataFrame) -> DataFrame:
    return with_required_column(diet, "data", calendar_day(F.col("data_referencia")))


def _filter_consumed_items(diet: DataFrame) -> DataFrame:
    return _with_calendar_date(diet).filter(F.col("caloria") > 0)


def daily_macros(diet: DataFrame) -> DataFrame:
    """Sum net nutrients per owner and day, newest first. Out-of-calendar keys share a null date."""
    day = calendar_day(F.col("data_referencia")).alias("data")
    return (
        diet.groupBy("owner_id", day)
        .agg(*_nutrient_sums())
        .orderBy(F.desc_nulls_last("data"), "owner_id")
    )


def diet_detail(diet: DataFrame) -> DataFrame:
    """Return diet items with their food names and nutrients, newest first."""
    details = diet.select(
        *DAY_KEY, "id_alimento", "nome_alimento", "quantidade", *NUTRIENTS
    )
    # Sorting by the day alone would put each day into a single range partition.
    return details.orderBy(
        F.desc("data_referencia"), "owner_id", "id_alimento", "quantidade"
    )


def with_food_names(diet_fact: DataFrame, foods: DataFrame) -> DataFrame:
    """Join current food names onto the diet fact, using the minimum name if an id has several."""
    foods_by_id = foods.dropna(subset="id_alimento").groupBy("id_alimento")
    food_names = foods_by_id.agg(F.min("nome_alimento").alias("nome_alimento"))
    return join_hot_keys(diet_fact, food_names, ["id_alimento"], "left")


def daily_series(
    diet_fact: DataFrame, health: DataFrame, foods: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Full outer join the stored diet fact's daily totals with the health fact, by owner and day.

    `itens_defasados` counts stale items, which have null calories although their food now has a
    value. It identifies the days that need a backfill.
    """
    ids_with_calories = foods.dropna(subset=["id_alimento", "caloria"]).select(
        "id_alimento"
    )
    stale_items = diet_fact.filter(F.isnull("caloria")).join(
        ids_with_calories, "id_alimento", "left_semi"
    )
    stale_flags = stale_items.select(*DAY_KEY, F.lit(True).alias("is_stale"))
    daily_totals = (
        diet_fact.unionByName(stale_flags, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count("is_stale").alias("stale"),
            *_nutrient_sums(),
        )
    )
    # The calendar is small enough to broadcast: one row per day for about 50 years.
    dates = F.broadcast(
        calendar.select(F.col("id_calendario").alias("data_referencia"), "data")
    )
    return (
        daily_totals.join(health, DAY_KEY, "full")
        .join(dates, "data_referencia", "left")
        .select(
            *DAY_KEY,
            "data",
            F.zeroifnull(F.col("rows") - F.col("stale")).alias("itens"),
            F.zeroifnull("stale").alias("itens_defasados"),
            *NUTRIENTS,
            *BALANCE_COLUMNS,
        )
    )


def latest_meals(meals: DataFrame, count: int = 1000) -> DataFrame:
    """Return the `count` most recent completed meal lines across all owners."""
    done_meals = filter_valid_dates(filter_done(meals)).select(
        *NOTE_KEY, "ordem", "data_referencia", "descricao"
    )
    return get_top_n(done_meals, count, F.desc("data_referencia"), *NOTE_KEY, "ordem")


def weekly_exercise(diet: DataFrame) -> DataFrame:
    """Aggregate logged days, active days, calories burned and gym hours per owner and week."""
    # Use a weekday bitmask to count distinct days in the same aggregation as the sums.
    day_bit = F.expr("shiftleft(1, weekday(data))")
    active_bit = F.when(F.col("caloria") < 0, day_bit).otherwise(0)
    return (
        _with_calendar_date(diet)
        .groupBy("owner_id", week_start(F.col("data")).alias("semana"))
        .agg(
            F.bit_count(F.bit_or(day_bit)).cast("long").alias("dias_registrados"),
            F.bit_count(F.bit_or(active_bit)).cast("long").alias("dias_ativos"),
            sum_exercise_calories().alias("caloria_exercicio"),
            F.zeroifnull(sum_activity_hours()).alias("horas_academia"),
        )
    )


def top_calorie_foods(diet: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` foods by calories per owner and month, with their calorie share."""
    # The monthly total is an extra row ranked ahead of the foods, so only the top few rows of each
    # month are shuffled to one partition, regardless of how many foods the owner has.
    month_keys = ["owner_id", "mes"]
    is_total = F.col("nome_alimento").isNull()
    month_total = F.max(F.when(is_total, F.col("soma"))).over(
        Window.partitionBy(*month_keys)
    )
    sort_order = [is_total.desc(), F.desc("caloria"), "nome_alimento"]
    return (
        _filter_consumed_items(diet)
        .withColumn("mes", to_month_key(F.col("data")))
        .groupingSets(
            [month_keys, [*month_keys, "nome_alimento"]], *month_keys, "nome_alimento"
        )
        .agg(F.count("*").alias("mencoes"), F.sum("caloria").alias("soma"))
        .withColumn("caloria", round_measure(F.col("soma")))
        .transform(first_per_group, month_keys, count + 1, *sort_order)
        .withColumns(
            {
                "participacao": F.col("soma") / month_total,
                "posicao": F.col("posicao") - 1,
            }
        )
        .filter(~is_total)
        .select(
            *month_keys,
            "posicao",
            "nome_alimento",
            "mencoes",
            "caloria",
            "participacao",
        )
    )


def category_macro_rollup(diet: DataFrame) -> DataFrame:
    """Roll up intake and exact owner counts per food category by month, quarter, year and total."""
    keys = ["categoria_alimento", "ano", "trimestre", "mes"]
    date_parts = {"ano": F.year, "trimestre": F.quarter, "mes": F.month}
    level = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in reversed(date_parts)),
        F.lit("total"),
    )
    owner_month_totals = (
        _filter_consumed_items(diet)
        .withColumns(
            {name: extract("data").cast("long") for name, extract in date_parts.items()}
        )
        .groupBy(*keys, "owner_id")
        .agg(F.count("*").alias("itens"), *_nutrient_sums())
    )
    return (
        owner_month_totals.groupingSets([keys[:depth] for depth in (4, 3, 2, 1)], *keys)
        .agg(
            F.sum("itens").alias("itens"),
            F.count_distinct("owner_id").alias("donos"),
            *_nutrient_sums(),
        )
        .select(
            "categoria_alimento",
            level.alias("nivel"),
            *date_parts,
            "itens",
            "donos",
            *NUTRIENTS,
        )
    )
