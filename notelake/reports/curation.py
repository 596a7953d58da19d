"""Reports that support manual curation of the food dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.dates import to_month_key, real_date, text_date_key
from notelake.functions.numbers import number
from notelake.operators.estimates import get_latest_reviews
from notelake.operators.foods import (
    CONFLICT_KEY,
    ESTIMATED,
    PENDING,
    canonical_unit,
    deduplicate_foods_by_name,
    count_portions,
    reference_quantity,
    count_units,
)
from notelake.operators.ranking import medians, with_position
from notelake.operators.skew import join_hot_keys


def review_queue(items: DataFrame, foods: DataFrame, dlq: DataFrame) -> DataFrame:
    """Rank foods in use that are pending or have a low-confidence estimate, most mentioned first."""
    status = F.col("status")
    needs_review = (status == PENDING) | (
        (status == ESTIMATED) & (F.col("imprecisao") == "Alto")
    )
    usage_counts = items.groupBy(F.col("alimento").alias("nome_alimento")).agg(
        F.count("*").alias("mencoes"), F.count_distinct("owner_id").alias("donos")
    )
    conflict_counts = dlq.groupBy("nome_alimento").agg(
        F.count_distinct("unidade_observada").alias("conflitos")
    )
    return (
        deduplicate_foods_by_name(foods.filter(needs_review), "status")
        .join(usage_counts, "nome_alimento")
        .join(conflict_counts, "nome_alimento", "left")
        .withColumn("conflitos", F.zeroifnull("conflitos"))
        .transform(with_position, F.desc("mencoes"), "nome_alimento")
    )


def estimate_accuracy(estimates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute calorie errors against the latest review, per model and reported imprecision.

    An estimate counts as close if it is within 20% of the reviewed calories.
    """
    # A model may return any 64-bit integer, so subtract in a wider type to avoid overflow.
    ground_truth = get_latest_reviews(reviews).select(
        "id_alimento", F.col("caloria").cast("decimal(20,0)").alias("reviewed")
    )
    abs_error = F.abs(F.col("caloria") - F.col("reviewed"))
    return (
        join_hot_keys(estimates, ground_truth.dropna(), ["id_alimento"])
        .groupBy("fonte", "imprecisao")
        .agg(
            F.count("*").alias("pares"),
            (F.sum(abs_error).cast("double") / F.count("*")).alias("erro_medio"),
            F.max(abs_error).try_cast("long").alias("erro_maximo"),
            F.count_if(5 * abs_error <= F.abs("reviewed")).alias("pares_proximos"),
        )
    )


def distinct_units(items: DataFrame) -> DataFrame:
    """Return each unit in use with its reference quantity, or null if it has no conversion yet."""
    units = items.select("unidade").distinct()
    return units.withColumn(
        "quantidade_referencia", reference_quantity(F.col("unidade"))
    )


def nutrient_coverage(items: DataFrame, foods: DataFrame) -> DataFrame:
    """Compute the monthly share of items with calories, and break down the rest by reason."""
    month = to_month_key(real_date(F.col("data_referencia"))).alias("mes")
    food_lookup = deduplicate_foods_by_name(
        foods, "unidade_de_medida", "quantidade_referencia", "caloria"
    )
    is_same_unit = F.col("unidade") == F.col("unidade_de_medida")
    can_compute_calories = F.col("caloria").isNotNull() & (
        F.col("quantidade_referencia") != 0
    )
    coverage_status = (
        F.when(F.col("alimento").isNull(), "sem_nome")
        .when(F.col("nome_alimento").isNull(), "desconhecido")
        .when(is_same_unit & can_compute_calories, "coberto")
        .when(is_same_unit, "sem_nutrientes")
        .otherwise("outra_unidade")
    )
    return (
        items.groupBy(month, "alimento", "unidade")
        .count()
        .join(food_lookup, F.col("alimento") == F.col("nome_alimento"), "left")
        .groupBy("mes", coverage_status.alias("situacao"))
        .agg(
            F.sum("count").alias("itens"),
            F.count_distinct("alimento").alias("alimentos"),
        )
        .withColumn(
            "fracao", F.col("itens") / F.sum("itens").over(Window.partitionBy("mes"))
        )
    )


def canonical_unit_drift(items: DataFrame, foods: DataFrame) -> DataFrame:
    """Return foods whose stored canonical unit is now less frequent than another unit."""
    is_stored_unit = F.col("unidade").eqNullSafe(F.col("unidade_de_medida"))
    stored_unit_count = F.sum(F.when(is_stored_unit, F.col("quantidade")).otherwise(0))
    return (
        count_units(items)
        .join(
            deduplicate_foods_by_name(foods, "unidade_de_medida"),
            F.col("alimento") == F.col("nome_alimento"),
        )
        .withColumn(
            "mencoes_atuais", stored_unit_count.over(Window.partitionBy("alimento"))
        )
        .transform(canonical_unit)
        .filter(F.col("mencoes_atuais") < F.col("quantidade"))
        .select(
            "nome_alimento",
            "unidade_de_medida",
            "mencoes_atuais",
            F.col("unidade").alias("unidade_lider"),
            F.col("quantidade").alias("mencoes_lider"),
        )
    )


def suggest_unit_factors(
    items: DataFrame, foods: DataFrame, min_items: int = 5
) -> DataFrame:
    """Estimate conversion factors to each food's stored unit, assuming equal median portions."""
    is_stored_unit = F.col("unidade") == F.col("unidade_de_medida")
    stored_unit_median = F.max(F.when(is_stored_unit, F.col("mediana")))
    return (
        count_portions(items)
        .filter(F.col("amount") > 0)
        .transform(medians, ["alimento", "unidade"], "amount")
        .filter(F.col("n") >= min_items)
        .join(
            deduplicate_foods_by_name(foods, "unidade_de_medida"),
            F.col("alimento") == F.col("nome_alimento"),
        )
        .withColumn(
            "mediana_canonica", stored_unit_median.over(Window.partitionBy("alimento"))
        )
        .filter(~is_stored_unit & F.col("mediana_canonica").isNotNull())
        .select(
            "nome_alimento",
            F.col("unidade").alias("unidade_observada"),
            "unidade_de_medida",
            F.col("n").alias("mencoes"),
            F.col("mediana").alias("mediana_observada"),
            "mediana_canonica",
            (F.col("mediana_canonica") / F.col("mediana")).alias("fator"),
        )
    )


def recovered_calories(
    factors: DataFrame, items: DataFrame, foods: DataFrame
) -> DataFrame:
    """Add each unit conflict's item count, and the items and calories recovered by its `fator`."""
    is_in_fact = text_date_key(F.col("data_referencia")).isNotNull()
    quantity = F.when(is_in_fact, number(F.col("quantidade")))
    item_totals = (
        items.groupBy("alimento", "unidade")
        .agg(F.count("*"), F.count(quantity), F.sum(quantity))
        .toDF(*CONFLICT_KEY, "itens", "measured", "quantidade")
    )
    portions = F.try_divide(
        F.col("quantidade") * F.col("fator"), "quantidade_referencia"
    )
    calories = F.col("caloria") * portions
    return (
        join_hot_keys(factors, item_totals, CONFLICT_KEY, "left")
        .join(
            deduplicate_foods_by_name(foods, "caloria", "quantidade_referencia"),
            "nome_alimento",
            "left",
        )
        .select(
            *factors.columns,
            F.zeroifnull("itens").alias("itens"),
            F.nvl2(calories, "measured", F.lit(0)).alias("itens_recuperados"),
            F.zeroifnull(calories).alias("caloria_recuperada"),
        )
    )
