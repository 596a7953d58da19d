"""Parse free-text meal lines into items with a quantity, a unit and a food.

'2 copos de leite + academia - 90min' becomes (400, mililitro, leite) and (1.50, hora, academia).
Every step is a narrow transformation using built-in functions, so there is no shuffle and the same
code supports batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake import schemas
from notelake.functions.columns import evaluate_once, map_lookup
from notelake.functions.numbers import NUMBER_PATTERN, exact_product, exact_quotient
from notelake.functions.text import WHITESPACE_PATTERN, strip

# Portuguese plural endings and their singulars, in the order in which they are applied.
PLURAL_ENDINGS = {
    "aes": "ao",
    "oes": "ao",
    "ens": "em",
    "ies": "ie",
    "eis": "el",
    "ps": "p",
    "as": "a",
    "os": "o",
    "es": "e",
}
# Household measures mapped to (conversion factor, metric unit).
HOUSEHOLD_MEASURES = {
    "copo": (200, "ml"),
    "xicara": (200, "ml"),
    "pratinho": (250, "g"),
    "prato": (500, "g"),
    "scoop": (15, "g"),
}
# Unit symbols mapped to their stored names.
UNIT_NAMES = {
    "h": "hora",
    "g": "grama",
    "kg": "kgrama",
    "ml": "mililitro",
    "un": "unidade",
}

# Supported item formats: '200g de arroz', '2 ovos', 'corrida - 40min', 'pao com 2 ovos'.
UNIT_PATTERN = "h|min|g|ml|kg|l|xicara|copo|fatia|scoop"
QUANTITY_UNIT_FOOD_PATTERN = (
    rf"({NUMBER_PATTERN})\s*({UNIT_PATTERN}|pratinho|prato)\s+(?:de|com)?\s*(.+)"
)
QUANTITY_FOOD_PATTERN = rf"({NUMBER_PATTERN})\s+(.+)"
FOOD_DASH_QUANTITY_PATTERN = rf"(.+)\s*-\s*({NUMBER_PATTERN})\s*({UNIT_PATTERN})?"
SIDE_DISH_PATTERN = r"\scom\s+[0-9]"


def _adapt_regex(pattern: str) -> str:
    """Make `\\s` match any Unicode whitespace and treat only LF as a line terminator."""
    return "(?dm)" + pattern.replace(r"\s", WHITESPACE_PATTERN)


def filter_done(df: DataFrame) -> DataFrame:
    """Return the completed rows of a checklist table (meals or tasks)."""
    return df.filter("foi_feito")


def strip_brackets(text: Column) -> Column:
    """Remove the brackets that mark goals."""
    return F.replace(F.replace(text, F.lit("[")), F.lit("]"))


def singularize(text: Column, endings: dict[str, str] = PLURAL_ENDINGS) -> Column:
    """Replace plural endings before a space or at the end of the text, applying rules in order."""
    padded = F.concat(text, F.lit(" "))
    for plural, singular in endings.items():
        padded = F.replace(padded, F.lit(plural + " "), F.lit(singular + " "))
    return F.rtrim(padded)


def split_items(text: Column) -> Column:
    """Split on '+' and trim each piece, keeping empty ones."""
    return F.transform(F.split(text, r"\+"), strip)


def split_sides(piece: Column) -> Column:
    """Return (tem_com_com_digito, item) structs, split on 'com' if a side dish has a quantity."""

    def build_entry(has_side: bool, item: Column) -> Column:
        return F.struct(F.lit(has_side).alias("tem_com_com_digito"), item.alias("item"))

    dishes = F.transform(
        F.split(piece, "com"), lambda dish: build_entry(True, strip(dish))
    )
    has_side_quantity = piece.contains("com") & piece.rlike(
        _adapt_regex(SIDE_DISH_PATTERN)
    )
    return F.when(has_side_quantity, dishes).otherwise(
        F.array(build_entry(False, piece))
    )


def split_meal_items(
    meals: DataFrame, endings: dict[str, str] = PLURAL_ENDINGS
) -> DataFrame:
    """Explode each completed line into one row per item or side dish, indexed by `posicao`."""
    pieces = split_items(F.col("descricao"))
    entries = F.posexplode(F.flatten(F.transform(pieces, split_sides))).alias(
        "posicao", "entry"
    )
    return (
        filter_done(meals)
        .withColumn(
            "descricao", singularize(strip_brackets(F.col("descricao")), endings)
        )
        .select("*", entries)
        .select(
            *schemas.NOTE_KEY,
            "ordem",
            F.col("posicao").cast("long"),
            "data_referencia",
            "eh_meta",
            "entry.*",
        )
    )


def _item_struct(quantity: Column, unit: Column, food: Column) -> Column:
    return F.struct(
        quantity.alias("quantidade"), unit.alias("unidade"), food.alias("alimento")
    )


def match_quantity_unit_food(item: Column) -> Column:
    """Parse an item like '200g de arroz'; null if it doesn't match."""
    pattern = _adapt_regex(QUANTITY_UNIT_FOOD_PATTERN)
    quantity, unit, food = (
        F.regexp_extract(item, pattern, group) for group in (1, 2, 3)
    )
    return F.when(item.rlike(pattern), _item_struct(quantity, unit, food))


def match_quantity_food(item: Column) -> Column:
    """Parse an item like '2 ovo' as a unit count; null if it doesn't match."""
    pattern = _adapt_regex(QUANTITY_FOOD_PATTERN)
    quantity, food = (F.regexp_extract(item, pattern, group) for group in (1, 2))
    return F.when(item.rlike(pattern), _item_struct(quantity, F.lit("un"), food))


def match_food_dash_quantity(item: Column) -> Column:
    """Parse an item like 'corrida - 40min', with an optional unit; null if it doesn't match."""
    # Matches can only begin at a line start. Anchoring keeps the search linear on long input.
    pattern = _adapt_regex("^" + FOOD_DASH_QUANTITY_PATTERN)
    food, quantity, unit = (
        F.regexp_extract(item, pattern, group) for group in (1, 2, 3)
    )
    return F.when(
        item.rlike(pattern), _item_struct(quantity, F.nullif(unit, F.lit("")), food)
    )


def match_bare_food(item: Column) -> Column:
    """Parse the whole item as one unit of a food; the food is null for an empty item."""
    return _item_struct(F.lit("1"), F.lit("un"), F.nullif(item, F.lit("")))


# Item parsers, in order of precedence.
ITEM_PARSERS = {
    "quantidade_unidade_alimento": match_quantity_unit_food,
    "quantidade_alimento": match_quantity_food,
    "alimento_quantidade": match_food_dash_quantity,
    "alimento": match_bare_food,
}


def parse_items(items: DataFrame) -> DataFrame:
    """Add `quantidade`, `unidade` and `alimento` from the first parser that matches `item`."""
    parsed_item = F.coalesce(
        *(parser(F.col("item")) for parser in ITEM_PARSERS.values())
    )
    return (
        items.withColumn("_reading", evaluate_once(parsed_item))
        .select(*items.columns, "_reading.*")
        .withColumn("alimento", strip(F.col("alimento")))
    )


def convert_household_units(
    items: DataFrame, measures: dict[str, tuple[int, str]] = HOUSEHOLD_MEASURES
) -> DataFrame:
    """Convert cups, plates and scoops to millilitres and grams using exact decimal arithmetic."""
    quantity = F.col("quantidade")
    unit = F.col("unidade")
    factor = map_lookup(
        unit, {measure: factor for measure, (factor, _) in measures.items()}
    )
    metric_unit = map_lookup(
        unit, {measure: target for measure, (_, target) in measures.items()}
    )
    converted = F.when(metric_unit.isNull(), quantity).otherwise(
        exact_product(quantity, factor)
    )
    return items.withColumns(
        {"quantidade": converted, "unidade": F.coalesce(metric_unit, unit)}
    )


def minutes_to_hours(items: DataFrame) -> DataFrame:
    """Convert minutes to hours, rounded half up to two decimal places."""
    quantity = F.col("quantidade")
    unit = F.col("unidade")
    hours = exact_quotient(quantity, 60)
    return items.withColumns(
        {
            "quantidade": F.when(unit == "min", hours).otherwise(quantity),
            "unidade": F.when(unit == "min", "h").otherwise(unit),
        }
    )


def name_units(items: DataFrame) -> DataFrame:
    """Replace unit symbols with the full names used in the food dimension."""
    return items.replace(UNIT_NAMES, subset=["unidade"])


def parse_and_normalize_items(
    items: DataFrame, measures: dict[str, tuple[int, str]] = HOUSEHOLD_MEASURES
) -> DataFrame:
    """Parse each `item` and normalize its quantity and unit, keeping the other columns."""
    return (
        parse_items(items)
        .transform(convert_household_units, measures)
        .transform(minutes_to_hours)
        .transform(name_units)
    )


def enrich_meals(
    meals: DataFrame,
    endings: dict[str, str] = PLURAL_ENDINGS,
    measures: dict[str, tuple[int, str]] = HOUSEHOLD_MEASURES,
) -> DataFrame:
    """Build the item table, one row per food or exercise. Duplicate rows are separate servings."""
    return parse_and_normalize_items(split_meal_items(meals, endings), measures).select(
        *schemas.ITEMS.names
    )
