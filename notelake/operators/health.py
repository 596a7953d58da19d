"""Daily health metrics: weight, age, height and basal calories per owner and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake import schemas
from notelake.functions.numbers import decimal_comma, normalize_decimal_separator
from notelake.operators.labels import (
    SATISFACTION,
    WEIGHT,
    filter_valid_dates,
    build_label_columns,
    pack_labels,
)
from notelake.operators.series import interpolate_time

# Defaults for missing profile values, and the activity factor for a sedentary day.
DEFAULT_BIRTH_YEAR = 2003
DEFAULT_HEIGHT_CM = 180
ACTIVITY_FACTOR = 1.2


def extract_weight_readings(labels: DataFrame) -> DataFrame:
    """Return one weight per owner and valid date, as a double and as text with a decimal point."""
    weights = filter_valid_dates(labels.filter(F.col("tipo") == WEIGHT))
    raw_weight = F.max("valor")
    return (
        weights.groupBy("owner_id", "data")
        .agg(
            decimal_comma(raw_weight).alias("peso"),
            normalize_decimal_separator(raw_weight).alias("exato"),
        )
        .filter(F.col("peso").isNotNull())
    )


def body_profile(
    days: DataFrame,
    profiles: DataFrame,
    birth_year: int = DEFAULT_BIRTH_YEAR,
    height_cm: int = DEFAULT_HEIGHT_CM,
) -> DataFrame:
    """Add `idade` (age in the year of `data`) and `altura`, using defaults for missing values."""
    profile_lookup = profiles.select(
        "owner_id", F.struct("ano_nascimento", "altura").alias("_body")
    )
    resolved_birth_year = F.coalesce("_body.ano_nascimento", F.lit(birth_year))
    return days.join(profile_lookup, "owner_id", "left").select(
        *days.columns,
        (F.year("data") - resolved_birth_year).alias("idade"),
        F.coalesce("_body.altura", F.lit(height_cm)).alias("altura"),
    )


def basal_calories(weight: Column, height: Column, age: Column) -> Column:
    """Estimate daily non-exercise calories using the Mifflin-St Jeor equation (1990) for men."""
    return (10 * weight + 6.25 * height - 5 * age + 5) * ACTIVITY_FACTOR


def derive_health(day_labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Derive daily health metrics from owner, `data` and string `peso`. Other columns pass through."""
    days = (
        day_labels.withColumn("peso", decimal_comma(F.col("peso")))
        .transform(interpolate_time, ["owner_id"], "data", ["peso"])
        .transform(body_profile, profiles)
        .withColumn(
            "caloria_basal", basal_calories(*map(F.col, ("peso", "altura", "idade")))
        )
        .withColumn(
            "data_referencia", F.replace(F.col("data").cast("string"), F.lit("-"))
        )
        .drop("data")
    )
    schema_columns = schemas.HEALTH_DAYS.names
    return days.select(
        *schema_columns, *(name for name in days.columns if name not in schema_columns)
    )


def enrich_health(
    labels: DataFrame, profiles: DataFrame, other_labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row per owner and valid date with any label, interpolating missing weights.

    `other_labels` are kept as string columns. A label whose name collides with a derived column
    is prefixed, e.g. `idade` becomes `rotulo_idade`.
    """
    packed, label_values = pack_labels(
        labels, sorted({WEIGHT, SATISFACTION, *other_labels})
    )
    required_columns = {
        "peso": label_values.pop(WEIGHT),
        "satisfacao": label_values.pop(SATISFACTION),
    }
    days = derive_health(
        filter_valid_dates(packed.withColumns(required_columns)), profiles
    )
    schema_columns = schemas.HEALTH_DAYS.names
    return days.select(
        *schema_columns, *build_label_columns(label_values, taken=schema_columns)
    )
