"""Data quality reports for maintainers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from notelake.operators import foods, spelling
from notelake.operators.calendar import calendar_dimension
from notelake.operators.skew import repartition_scan
from notelake.plans.ingest import SNAPSHOTS
from notelake.queries.derived import load_diet_items
from notelake.reports import audit, curation, weight
from notelake.sources.inputs import Inputs

# "10.000" uses a thousands separator but parses as 10; "0.50" has a redundant trailing zero.
SUSPICIOUS_QUANTITIES = ("10.000", "0.50")


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("notas_nutricao_enriquecida")


def _read_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("d_alimento")


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid dates and days in several files, per extracted table and owner."""
    inputs = Inputs(spark, data_dir)
    return audit.bronze_audit(
        {spec.name: inputs.read(spec.name) for spec in SNAPSHOTS.values()}
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily counts of owners who have labels and meals."""
    labels = Inputs(spark, data_dir).read("notas_atributos")
    return audit.calendar_coverage(
        calendar_dimension(spark), labels, _read_items(spark, data_dir)
    )


def meal_pattern_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meal items by parsing pattern and unit, with a typical example of each."""
    return audit.meal_pattern_usage(
        repartition_scan(Inputs(spark, data_dir).read("notas_nutricao"))
    )


def odd_quantities(
    spark: SparkSession,
    data_dir: str,
    quantities: Sequence[str] = SUSPICIOUS_QUANTITIES,
) -> DataFrame:
    """Return meal items with a suspiciously formatted quantity."""
    return audit.odd_quantities(_read_items(spark, data_dir), quantities)


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meal items that exceed five times the typical portion of their food."""
    return audit.quantity_outliers(_read_items(spark, data_dir))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weight readings that are outliers within the surrounding four-week window."""
    return weight.weight_outliers(Inputs(spark, data_dir).read("notas_atributos"))


def orphan_meal_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose meals are missing from the health fact, with the excluded calories."""
    inputs = Inputs(spark, data_dir)
    return audit.orphan_meal_days(
        load_diet_items(inputs), inputs.read("notas_atributos")
    )


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct units in the meal items, to identify missing conversions."""
    return curation.distinct_units(_read_items(spark, data_dir))


def unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per food and unit. These counts determine each food's canonical unit."""
    return foods.count_units(_read_items(spark, data_dir))


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly calorie coverage of meal items, with the reasons for missing values."""
    return curation.nutrient_coverage(
        _read_items(spark, data_dir), _read_foods(spark, data_dir)
    )


def canonical_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foods whose stored unit is no longer the most frequent, so most items lack nutrients."""
    return curation.canonical_unit_drift(
        _read_items(spark, data_dir), _read_foods(spark, data_dir)
    )


def suggest_unit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a conversion factor for each unit conflict from typical portions in both units."""
    return curation.suggest_unit_factors(
        _read_items(spark, data_dir), _read_foods(spark, data_dir)
    )


def food_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster food names, mapping likely misspellings to their common spelling."""
    return spelling.cluster_food_names(_read_items(spark, data_dir))
