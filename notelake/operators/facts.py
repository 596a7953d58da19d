"""Build the diet (nutrients per item) and health (daily energy balance) fact tables.

Exercise is a "food" with negative calories, so one item table holds both intake and expenditure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake import schemas
from notelake.functions.columns import with_required_column
from notelake.functions.dates import text_date_key
from notelake.functions.numbers import number, round_measure
from notelake.operators.foods import UNIT_COLUMN, deduplicate_foods_by_name
from notelake.operators.merge import diff_snapshots
from notelake.operators.skew import skew_aware_lookup_join
from notelake.schemas import DAY_KEY, NUTRIENTS

GYM_ACTIVITY = "academia"
# The daily protein goal, in grams per kilogram of body weight.
PROTEIN_PER_KG = 1.8

# Dimension columns the fact tables depend on, in addition to the food name.
FACT_INPUT_COLUMNS = [
    UNIT_COLUMN,
    "id_alimento",
    "quantidade_referencia",
    "categoria_alimento",
    *NUTRIENTS,
]
# Maximum number of date strings pushed down to the scan. Does not affect the result.
MAX_PUSHDOWN_DATE_STRINGS = 2000


def filter_unkeyed_items(items: DataFrame) -> DataFrame:
    """Return the items excluded from the fact tables because they have no integer date key."""
    return items.filter(text_date_key(F.col("data_referencia")).isNull())


def summarize_items(items: DataFrame) -> DataFrame:
    """Aggregate items in one pass for `unit_counts_from_summary` and `unkeyed_items_from_summary`."""
    is_unkeyed = text_date_key(F.col("data_referencia")).isNull()
    unkeyed = F.when(is_unkeyed, F.struct(*items.columns)).alias("unkeyed")
    return items.groupBy("alimento", "unidade", unkeyed).count()


def unit_counts_from_summary(summary: DataFrame) -> DataFrame:
    """Derive the output of `foods.count_units` from the item summary."""
    return summary.groupBy("alimento", "unidade").agg(
        F.sum("count").alias("quantidade")
    )


def unkeyed_items_from_summary(summary: DataFrame) -> DataFrame:
    """Rebuild `filter_unkeyed_items` rows, exploding duplicates in two steps to keep arrays small."""
    count, chunk_size = F.col("count"), F.lit(10_000)
    return (
        summary.filter(F.col("unkeyed").isNotNull())
        .withColumn("made", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .select(
            "unkeyed",
            F.explode(F.sequence(F.lit(1), F.least(chunk_size, count - F.col("made")))),
        )
        .select("unkeyed.*")
    )


def _prepare_fact_items(items: DataFrame) -> DataFrame:
    """Convert dates to keys and quantities to numbers, dropping items without a date key."""
    return with_date_key(items).withColumn("quantidade", number(F.col("quantidade")))


def filter_by_date_key(
    df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the unmodified rows whose date key, derived from `data_referencia`, matches `predicate`.

    Data skipping works on the stored string but not on a derived key, so the matching date strings
    are first collected from that column and then pushed down as a filter.
    """
    is_match = predicate(text_date_key(F.col("data_referencia")))
    date_strings = df.select("data_referencia").distinct()
    matching_dates = with_required_column(
        date_strings, "_", F.when(is_match, True)
    ).take(MAX_PUSHDOWN_DATE_STRINGS + 1)
    if len(matching_dates) > MAX_PUSHDOWN_DATE_STRINGS:
        return df.filter(is_match)
    return df.filter(
        F.col("data_referencia").isin([text for text, _ in matching_dates])
    )


def _with_factor(foods: DataFrame) -> DataFrame:
    """Add a null `fator` column unless one exists, as it does after `foods.with_converted_units`."""
    if "fator" in foods.columns:
        return foods
    return foods.withColumn("fator", F.lit(None).cast("double"))


def _select_fact_inputs(foods: DataFrame) -> DataFrame:
    return deduplicate_foods_by_name(_with_factor(foods), *FACT_INPUT_COLUMNS, "fator")


def lookup_food(
    items: DataFrame, foods: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left join items to the food dimension on name and unit.

    Food names are free text, so the dimension is unbounded, and items are skewed towards a few
    common foods. Pass precomputed unit `counts` to avoid an extra pass to detect those hot keys.
    """
    food_lookup = _select_fact_inputs(foods).withColumns(
        {"alimento": F.col("nome_alimento"), "unidade": F.col(UNIT_COLUMN)}
    )
    key_counts = (
        None if counts is None else counts.withColumnRenamed("quantidade", "count")
    )
    return skew_aware_lookup_join(
        items, food_lookup, ["alimento", "unidade"], key_counts
    )


def scale_nutrients(matched: DataFrame) -> DataFrame:
    """Scale the nutrients from the food's reference quantity to the quantity eaten."""
    portions = F.try_divide("quantidade", "quantidade_referencia")
    return matched.withColumns({name: F.col(name) * portions for name in NUTRIENTS})


def build_diet_items(
    items: DataFrame, foods: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Build diet fact rows, denormalized with the matched food's name and category.

    Reports read these columns instead of joining on `id_alimento`, since manual edits can leave an
    id null or duplicated. The stored fact table keeps them as hidden columns.
    """
    converted_quantity = F.col("quantidade") * F.coalesce("fator", F.lit(1.0))
    matched = _prepare_fact_items(lookup_food(items, foods, counts)).withColumn(
        "quantidade", converted_quantity
    )
    scaled = scale_nutrients(matched)
    return scaled.select(
        *schemas.DIET_FACT.names, "nome_alimento", "categoria_alimento"
    )


def diet_fact(items: DataFrame, foods: DataFrame) -> DataFrame:
    """Build the diet fact table: each item with its date key, food id and unrounded nutrients."""
    return build_diet_items(items, foods).select(*schemas.DIET_FACT.names)


def find_changed_foods(old_foods: DataFrame, new_foods: DataFrame) -> DataFrame:
    """Return each `alimento` whose fact inputs differ between the old and new dimension."""
    columns = ["nome_alimento", *FACT_INPUT_COLUMNS, "fator"]
    old, new = (
        _with_factor(foods).select(*columns, F.lit(is_new).alias("is_new"))
        for foods, is_new in ((old_foods, False), (new_foods, True))
    )
    symmetric_diff = (
        old.unionByName(new)
        .filter(F.col("nome_alimento").isNotNull())
        .groupBy(*columns)
        .agg((F.min("is_new") == F.max("is_new")).alias("in_one_only"))
        .filter("in_one_only")
    )
    return symmetric_diff.select(F.col("nome_alimento").alias("alimento"))


def with_date_key(df: DataFrame) -> DataFrame:
    """Replace the `data_referencia` string with its date key, dropping rows that have none."""
    return with_required_column(
        df, "data_referencia", text_date_key(F.col("data_referencia"))
    )


def find_affected_days(
    items: DataFrame, old_foods: DataFrame, new_foods: DataFrame
) -> DataFrame:
    """Return the date keys of items whose food changed between two dimension snapshots."""
    food_dates = items.select("alimento", "data_referencia").distinct()
    affected = food_dates.join(
        find_changed_foods(old_foods, new_foods), "alimento", "left_semi"
    )
    return with_date_key(affected.select("data_referencia"))


def sum_consumed(nutrient: str) -> Column:
    """Sum a nutrient over consumed items, i.e. rows with positive calories."""
    return F.zeroifnull(F.sum(F.when(F.col("caloria") > 0, F.col(nutrient))))


def sum_exercise_calories() -> Column:
    """Sum the calories burned by exercise, as a positive number."""
    return F.zeroifnull(F.sum(F.when(F.col("caloria") < 0, -F.col("caloria"))))


def sum_activity_hours(activity: str = GYM_ACTIVITY) -> Column:
    """Sum the hours spent on `activity`, returning null if no rows match."""
    return F.sum(F.when(F.col("nome_alimento") == activity, F.col("quantidade")))


def compute_daily_totals(diet_items: DataFrame) -> DataFrame:
    """Sum `build_diet_items` rows per owner and day, computing all measures in one pass."""
    return diet_items.groupBy(*DAY_KEY).agg(
        sum_consumed("caloria").alias("caloria_consumida"),
        F.abs(sum_consumed("proteina")).alias("proteina_consumida"),
        sum_exercise_calories().alias("caloria_exercicio"),
        sum_activity_hours().alias("horas_academia"),
    )


def join_daily_totals(days: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join health days to their totals. Meals on days without any label are excluded."""
    keyed_days = days.select(*schemas.HEALTH_DAYS.names).withColumn(
        "data_referencia", F.col("data_referencia").cast("long")
    )
    zero_fill_columns = ("caloria_consumida", "proteina_consumida", "caloria_exercicio")
    return keyed_days.join(totals, DAY_KEY, "left").withColumns(
        {name: F.zeroifnull(name) for name in zero_fill_columns}
    )


def health_fact(
    days: DataFrame, diet_items: DataFrame, protein_per_kg: float = PROTEIN_PER_KG
) -> DataFrame:
    """Compute daily energy balance from `build_diet_items` rows, rounding measures once at the end."""
    total_expenditure = F.col("caloria_basal") + F.col("caloria_exercicio")
    measures = {
        "peso": F.col("peso"),
        "caloria_basal": F.col("caloria_basal"),
        "caloria_consumida": F.col("caloria_consumida"),
        "caloria_total": total_expenditure,
        "caloria_superavit": F.col("caloria_consumida") - total_expenditure,
        "horas_academia": F.col("horas_academia"),
        "proteina_consumida": F.col("proteina_consumida"),
        "meta_proteina": F.col("peso") * protein_per_kg,
    }
    return (
        join_daily_totals(days, compute_daily_totals(diet_items))
        .withColumns({name: round_measure(value) for name, value in measures.items()})
        .select(*schemas.HEALTH_FACT.names)
    )


def find_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the last state of inserted, updated and deleted health fact rows, tagged by `acao`."""
    change_type = F.when(F.isnull("before"), "novo").when(F.isnull("after"), "removido")
    latest_row = F.coalesce("after", "before")
    return diff_snapshots(before, after, DAY_KEY).select(
        *DAY_KEY,
        change_type.otherwise("alterado").alias("acao"),
        *(
            latest_row[name].alias(name)
            for name in after.columns
            if name not in DAY_KEY
        ),
    )


def find_days_with_changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days whose calorie or protein totals differ between two health fact snapshots."""
    measures = {
        "consumida": "caloria_consumida",
        "total": "caloria_total",
        "proteina": "proteina_consumida",
    }
    totals = F.struct(*measures.values())
    snapshots = ("antes", "depois")
    return (
        before.select(*DAY_KEY, totals.alias("antes"))
        .join(after.select(*DAY_KEY, totals.alias("depois")), DAY_KEY)
        .filter(F.col("antes") != F.col("depois"))
        .select(
            *DAY_KEY,
            *(
                F.col(s)[c].alias(f"{name}_{s}")
                for name, c in measures.items()
                for s in snapshots
            ),
        )
    )
