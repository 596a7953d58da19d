"""Parse free-form meal text: comma-separated lists, decimal commas, fractions and number words.

The stored item table uses the fixed patterns in `meals` so that historical data stays comparable.
The lenient patterns here are the first step of `learning.meal_text`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once, map_lookup
from notelake.functions.numbers import decimal_comma
from notelake.functions.text import strip
from notelake.operators.meals import HOUSEHOLD_MEASURES, UNIT_NAMES, strip_brackets

NUMBER_WORDS = {
    "meio": 0.5,
    "meia": 0.5,
    "um": 1.0,
    "uma": 1.0,
    "dois": 2.0,
    "duas": 2.0,
    "tres": 3.0,
    "quatro": 4.0,
    "cinco": 5.0,
    "seis": 6.0,
    "sete": 7.0,
    "oito": 8.0,
    "nove": 9.0,
    "dez": 10.0,
}
# Fixed-size measures that don't need to be learned, mapped to (amount, stored unit).
KNOWN_MEASURES = {
    **dict.fromkeys(["g", "grama"], (1.0, "grama")),
    **dict.fromkeys(["kg", "quilo"], (1000.0, "grama")),
    **dict.fromkeys(["ml", "mililitro"], (1.0, "mililitro")),
    **dict.fromkeys(["l", "litro"], (1000.0, "mililitro")),
    **dict.fromkeys(["h", "hora"], (1.0, "hora")),
    **dict.fromkeys(["min", "minuto"], (1 / 60, "hora")),
    **dict.fromkeys(["un", "unidade"], (1.0, "unidade")),
    "fatia": (1.0, "fatia"),
    **{
        name: (float(size), UNIT_NAMES[unit])
        for name, (size, unit) in HOUSEHOLD_MEASURES.items()
    },
}

AMOUNT_PATTERN = rf"[0-9]+(?:[.,/⁄][0-9]+)?+|(?:{'|'.join(NUMBER_WORDS)})\b"
MEASURE_PATTERN = "|".join(KNOWN_MEASURES)
AMOUNT_FIRST_PATTERN = (
    rf"^({AMOUNT_PATTERN})\s*+(?:({MEASURE_PATTERN})s?\s+(?:(?:de|com)\s+)?)?(\D.*)$"
)
AMOUNT_LAST_PATTERN = (
    rf"^(\D*\S)\s*-\s*({AMOUNT_PATTERN})\s*(?:({MEASURE_PATTERN})s?)?$"
)
# Items are separated by a plus sign, or by a comma, 'com' or 'e' adjacent to an amount.
CONJUNCTION_PATTERN = r"(?:,|\scom|\se)\s+"
SEPARATOR_PATTERN = rf"\+|{CONJUNCTION_PATTERN}(?={AMOUNT_PATTERN})|(?<=[0-9](?: ?(?:g|ml))?){CONJUNCTION_PATTERN}"
# Matches the checkbox marker left on an indented line after brackets are stripped.
LEFTOVER_CHECKBOX_PATTERN = r"^- x\s"


def split_leniently(line: Column) -> Column:
    """The non-empty items of a line. '2 ovos, 1 cafe com leite' has two."""
    cleaned = F.regexp_replace(strip_brackets(line), LEFTOVER_CHECKBOX_PATTERN, "")
    return F.array_remove(F.transform(F.split(cleaned, SEPARATOR_PATTERN), strip), "")


def _parse_amount(text: Column, measure: Column) -> Column:
    """Parse a number word, fraction, grouped thousands ('10.000') or decimal (comma or dot)."""
    # Unicode normalization turns '1½' into '11⁄2', so the numerator is one digit.
    whole, numerator, denominator = (
        F.regexp_extract(text, "^([0-9]*)([0-9])[/⁄]([0-9]+)$", group).try_cast(
            "double"
        )
        for group in (1, 2, 3)
    )
    is_small_unit = measure.isNull() | measure.isin("g", "ml")
    has_thousands_separator = is_small_unit & text.rlike(r"^[1-9][0-9]{0,2}\.[0-9]{3}$")
    return F.coalesce(
        F.when(has_thousands_separator, F.replace(text, F.lit(".")).try_cast("double")),
        decimal_comma(text),
        map_lookup(text, NUMBER_WORDS),
        F.zeroifnull(whole) + F.try_divide(numerator, denominator),
    )


def parse_amounts(items: DataFrame) -> DataFrame:
    """Parse each `item` into an optional `amount` and known `measure`, plus the remainder, `rest`."""
    item = F.col("item")

    def extract_parts(pattern: str, *groups: int) -> Column:
        fields = (
            F.nullif(F.regexp_extract(item, pattern, group), F.lit("")).alias(name)
            for name, group in zip(("written", "measure", "rest"), groups)
        )
        return F.when(item.rlike(pattern), F.struct(*fields))

    parts = F.coalesce(
        extract_parts(AMOUNT_FIRST_PATTERN, 1, 2, 3),
        extract_parts(AMOUNT_LAST_PATTERN, 2, 3, 1),
    )
    amount = _parse_amount(F.col("_parts.written"), F.col("_parts.measure"))
    return (
        items.withColumn("_parts", evaluate_once(parts))
        .withColumn("amount", evaluate_once(amount))
        .withColumns(
            {
                "measure": F.col("_parts.measure"),
                "rest": F.coalesce("_parts.rest", item),
            }
        )
        .drop("_parts")
    )


def measure_size(measure: Column) -> Column:
    return map_lookup(
        measure, {name: size for name, (size, _) in KNOWN_MEASURES.items()}
    )


def measure_unit(measure: Column) -> Column:
    return map_lookup(
        measure, {name: unit for name, (_, unit) in KNOWN_MEASURES.items()}
    )
