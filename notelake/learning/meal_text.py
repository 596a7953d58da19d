"""Lenient parsing of meal lines, covering cases that the fixed patterns misparse.

The fixed patterns parse '0,5 l de agua' as five litres, 'meio prato de arroz' as a food name, and
both '6 colheres de arroz' and a bare 'arroz' as piece counts. This module parses amounts leniently
and learns each food's median portion from items that state a quantity in the food's own unit. A
word is treated as a measure if it precedes several known foods, and its size is estimated so that
those items match the median portions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once
from notelake.operators.amounts import (
    measure_size,
    measure_unit,
    parse_amounts,
    split_leniently,
)
from notelake.operators.foods import (
    ESTIMATED,
    REVIEWED,
    UNIT_COLUMN,
    deduplicate_foods_by_name,
)
from notelake.operators.meals import filter_done, singularize
from notelake.operators.ranking import first_per_group, medians
from notelake.operators.skew import (
    join_hot_keys,
    skew_aware_lookup_join,
    repartition_scan,
)
from notelake.schemas import NOTE_KEY
from notelake.scratch import stage

COUNT_UNIT = "unidade"
MEASURE_OF_FOOD_PATTERN = r"^(\p{L}+) de (.+)$"


def _stem(name: Column) -> Column:
    """Stem a name to match its plural, even where singularisation fails: 'pao franc(eses)'."""
    return F.regexp_replace(singularize(name), r"(?<=[^es ])[es]+\b", "")


def _index_foods_by_stem(foods: DataFrame) -> DataFrame:
    """Return one `food` (name, unit) per stem, preferring those with nutrients to pending typos."""
    has_nutrients = F.col("status").isin(ESTIMATED, REVIEWED)
    food = F.struct(
        F.col("nome_alimento").alias("name"), F.col(UNIT_COLUMN).alias("unit")
    )
    return (
        deduplicate_foods_by_name(foods, UNIT_COLUMN, "status")
        .withColumn("stem", _stem(F.col("nome_alimento")))
        .transform(first_per_group, ["stem"], 1, has_nutrients.desc(), "nome_alimento")
        .select("stem", food.alias("food"))
    )


def _parse_distinct_items(items: DataFrame, foods: DataFrame) -> DataFrame:
    """Return each distinct item with its `count`, parsed fields and candidate food matches.

    `word` and `measured_food` are set when the item may use an unknown measure, as in
    '2 colheres de mel', but not for '2 paes de queijo', which already matches a `food`.
    """
    foods_by_stem = _index_foods_by_stem(foods)

    def lookup_food(df: DataFrame, text: Column, output_col: str) -> DataFrame:
        stemmed = df.withColumn("stem", evaluate_once(_stem(text)))
        return join_hot_keys(
            stemmed, foods_by_stem.toDF("stem", output_col), ["stem"], "left"
        ).drop("stem")

    measure = F.col("measure")
    is_unmatched = (F.col("amount") > 0) & measure.isNull() & F.col("food").isNull()
    word, measured_food = (
        F.when(
            is_unmatched,
            F.nullif(
                F.regexp_extract("rest", MEASURE_OF_FOOD_PATTERN, group), F.lit("")
            ),
        )
        for group in (1, 2)
    )
    return (
        parse_amounts(repartition_scan(stage(items.groupBy("item").count())))
        .withColumn(
            "quantity", F.col("amount") * F.coalesce(measure_size(measure), F.lit(1.0))
        )
        .withColumn("stated_unit", F.coalesce(measure_unit(measure), F.lit(COUNT_UNIT)))
        .transform(lookup_food, F.col("rest"), "food")
        .transform(lookup_food, measured_food, "measured_food")
        .withColumn("word", _stem(word))
    )


def _compute_median_portions(parsed_items: DataFrame) -> DataFrame:
    """Compute the median `portion` per food `name` from items stated in the food's own unit."""
    return (
        parsed_items.filter(
            (F.col("stated_unit") == F.col("food.unit")) & (F.col("quantity") > 0)
        )
        .groupBy("food.name", "quantity")
        .agg(F.sum("count").alias("count"))
        .transform(medians, ["name"], "quantity")
        .select("name", F.col("mediana").alias("portion"))
    )


def _learn_measure_sizes(
    parsed_items: DataFrame, portions: DataFrame, min_foods: int
) -> DataFrame:
    """Estimate the `size` of each `word` that precedes at least `min_foods` foods of one `unit`."""
    measure_key = ["word", "unit"]
    occurrences = parsed_items.select(
        "word", "measured_food.*", "amount", "count"
    ).dropna()
    food_counts = occurrences.groupBy(*measure_key).agg(
        F.count_distinct("name").alias("foods")
    )
    return (
        join_hot_keys(occurrences, portions, ["name"])
        .groupBy(
            *measure_key, F.round(F.col("portion") / F.col("amount"), 2).alias("size")
        )
        .agg(F.sum("count").alias("count"))
        .transform(medians, measure_key, "size")
        .join(food_counts.filter(F.col("foods") >= min_foods), measure_key)
        .select(*measure_key, F.col("mediana").alias("size"))
    )


def _resolve_items(
    parsed_items: DataFrame, portions: DataFrame, measures: DataFrame
) -> DataFrame:
    """Select the highest-priority interpretation available for each distinct item."""

    def build_candidate(
        quantity: Column, unit_col: str, food_col: str, method: str
    ) -> Column:
        fields = F.struct(
            F.round(quantity, 2).alias("quantidade"),
            F.col(unit_col).alias("unidade"),
            F.coalesce(food_col, "rest").alias("alimento"),
            F.lit(method).alias("metodo"),
        )
        return F.when(quantity.isNotNull(), fields)

    best_candidate = F.coalesce(
        build_candidate(
            F.col("amount") * F.col("size"),
            "unit",
            "measured_food.name",
            "medida_aprendida",
        ),
        build_candidate(F.col("quantity"), "stated_unit", "name", "como_escrito"),
        build_candidate(F.col("portion"), "food.unit", "name", "porcao_usual"),
        build_candidate(F.lit(1.0), "stated_unit", "name", "sem_quantidade"),
    )
    return (
        parsed_items.withColumns(
            {"name": F.col("food.name"), "unit": F.col("measured_food.unit")}
        )
        .transform(join_hot_keys, portions, ["name"], "left")
        .transform(join_hot_keys, measures, ["word", "unit"], "left")
        .select("item", F.inline(F.array(best_candidate)))
    )


def interpret_free_meal_text(
    meals: DataFrame, foods: DataFrame, min_foods: int = 3
) -> DataFrame:
    """Infer the most likely quantity, unit and food for each item in the completed meal lines.

    `metodo` records the source of the quantity: 'como_escrito' for the text, 'medida_aprendida' for
    a learnt measure, 'porcao_usual' for the food's median portion, and 'sem_quantidade' for the
    default of one piece. Item texts repeat often, so each distinct text is parsed only once.
    """
    exploded_items = F.posexplode(split_leniently(F.col("descricao"))).alias(
        "posicao", "item"
    )
    items = stage(
        filter_done(meals)
        .select(*NOTE_KEY, "ordem", "data_referencia", exploded_items)
        .withColumn("posicao", F.col("posicao").cast("long"))
    )
    parsed_items = stage(_parse_distinct_items(items, foods))
    portions = stage(_compute_median_portions(parsed_items))
    resolved_items = stage(
        _resolve_items(
            parsed_items,
            portions,
            _learn_measure_sizes(parsed_items, portions, min_foods),
        )
    )
    return skew_aware_lookup_join(items, resolved_items, ["item"]).select(
        *items.columns, *resolved_items.drop("item").columns
    )
