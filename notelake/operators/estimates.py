"""Parse LLM nutrient estimates and apply them, along with manual reviews, to the food dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake import schemas
from notelake.functions.columns import all_of, evaluate_once
from notelake.functions.json_arrays import simplify_json_array
from notelake.functions.text import strip
from notelake.operators.foods import ESTIMATED, PENDING, REVIEWED
from notelake.operators.merge import get_latest_records, anti_join_keys
from notelake.operators.skew import join_hot_keys
from notelake.schemas import NUTRIENTS

ACCEPTED = "aceita"
BAD_ELEMENT = "elemento_invalido"
BAD_REPLY = "resposta_invalida"
# Allowed uncertainty levels for an estimate. 'Médio' is normalized to 'Medio'.
IMPRECISION_LEVELS = ("Baixo", "Medio", "Alto")
REVIEW_SOURCE = "manual"

# Food attributes supplied by an estimate or a review.
VALUE_COLUMNS = ["categoria_alimento", "imprecisao", *NUTRIENTS]
ESTIMATE_FIELDS = ["id_alimento", *VALUE_COLUMNS]


def _normalize_imprecision(imprecision: Column) -> Column:
    return F.when(imprecision == "Médio", "Medio").otherwise(imprecision)


def _with_elements(replies: DataFrame) -> DataFrame:
    """Add `elementos`, which is null unless the reply is exactly one JSON array.

    Spark's parser ignores trailing content after the first value. To detect it, the reply is
    wrapped in an outer array with its own hash, which it can't contain, as a sentinel the parser
    must reach. Only replies that Spark rejects but that look like arrays fall back to Python.
    """
    reply = F.col("resposta")
    parsed = F.col("_parsed")
    elements = F.col("elementos")
    wrapped = F.concat(F.lit("["), strip(reply), F.lit(',"'), F.md5(reply), F.lit('"]'))
    is_fully_parsed = F.try_variant_get(parsed, "$[1]", "string") == F.md5(reply)
    native_elements = F.when(
        is_fully_parsed, F.try_variant_get(parsed, "$[0]", "array<variant>")
    )
    unparsed = F.when(elements.isNull() & strip(reply).like("[%]"), strip(reply))
    fallback_elements = F.try_parse_json(
        simplify_json_array(unparsed, ESTIMATE_FIELDS)
    ).cast("array<variant>")
    return (
        replies.withColumn("_parsed", evaluate_once(F.try_parse_json(wrapped)))
        .withColumn("elementos", evaluate_once(native_elements))
        .withColumn("elementos", F.coalesce(elements, fallback_elements))
    )


def _get_typed_field(element: Column, name: str) -> Column:
    """Extract a JSON field, or null on a type mismatch: 5.0 and "5" are not valid integers."""
    expected_type = schemas.ESTIMATES[name].dataType.simpleString()
    value = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(value) == expected_type.upper(),
        value.try_cast(expected_type),
    ).alias(name)


def _is_valid(estimate: Column) -> Column:
    has_valid_imprecision = _normalize_imprecision(estimate["imprecisao"]).isin(
        *IMPRECISION_LEVELS
    )
    return all_of(
        *(estimate[name].isNotNull() for name in ESTIMATE_FIELDS), has_valid_imprecision
    )


def load_estimates(replies: DataFrame) -> DataFrame:
    """Explode each reply into one row per element, or one row at `posicao` -1 if it isn't an array.

    `situacao` holds the validation status. Accepted rows contain the estimate, and the first
    rejected row of a reply contains its raw text. Invalid elements are not repaired and don't
    affect the other elements.
    """
    typed_estimates = F.transform(
        "elementos",
        lambda e: F.struct(*(_get_typed_field(e, name) for name in ESTIMATE_FIELDS)),
    )
    first_invalid_index = (
        F.array_position(F.transform("_estimates", _is_valid), False) - 1
    )
    estimate = F.col("_estimate")
    position = F.col("posicao")
    is_valid = _is_valid(estimate)
    error_status = F.when(position.isNull(), BAD_REPLY).otherwise(BAD_ELEMENT)
    return (
        _with_elements(get_latest_records(replies, ["resposta_id"], ["recebido_em"]))
        .withColumn("_estimates", evaluate_once(typed_estimates))
        .filter(~F.array_size("_estimates").eqNullSafe(0))
        .withColumn("_first_bad", evaluate_once(first_invalid_index))
        .select("*", F.posexplode_outer("_estimates").alias("posicao", "_estimate"))
        .select(
            "resposta_id",
            F.coalesce(position, F.lit(-1)).cast("long").alias("posicao"),
            F.when(is_valid, ACCEPTED).otherwise(error_status).alias("situacao"),
            "recebido_em",
            "fonte",
            *(F.when(is_valid, estimate[name]).alias(name) for name in ESTIMATE_FIELDS),
            F.when(position.eqNullSafe(F.col("_first_bad")), F.col("resposta")).alias(
                "resposta"
            ),
        )
        .withColumn("imprecisao", _normalize_imprecision(F.col("imprecisao")))
    )


def accepted(parsed_estimates: DataFrame) -> DataFrame:
    """Return the accepted rows from `load_estimates`."""
    return parsed_estimates.filter(F.col("situacao") == ACCEPTED).select(
        *schemas.ESTIMATES.names
    )


def get_rejected_estimates(parsed_estimates: DataFrame) -> DataFrame:
    """Return the rejected rows from `load_estimates`, including each reply's raw text once."""
    return parsed_estimates.filter(F.col("situacao") != ACCEPTED).select(
        *schemas.REJECTED_ESTIMATES.names
    )


def get_latest_estimates(estimates: DataFrame) -> DataFrame:
    """Return the latest estimate for each food id."""
    return get_latest_records(
        estimates, ["id_alimento"], ["recebido_em", "resposta_id", "posicao"]
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each non-null food id."""
    reviews_with_id = reviews.filter(F.col("id_alimento").isNotNull())
    return get_latest_records(
        reviews_with_id, ["id_alimento"], ["revisado_em", "revisao_id"]
    )


def prepare_review_upserts(reviews: DataFrame) -> DataFrame:
    """Build the upsert source: the latest review per food id, plus distinct reviews with no id."""
    reviews_without_id = reviews.filter(F.col("id_alimento").isNull()).distinct()
    return (
        get_latest_reviews(reviews)
        .unionByName(reviews_without_id)
        .select("id_alimento", *VALUE_COLUMNS)
    )


def filter_unknown_food_ids(df: DataFrame, foods: DataFrame) -> DataFrame:
    """Return the estimates or reviews whose food id is null or missing from the dimension."""
    return anti_join_keys(df, foods.select("id_alimento").dropna())


def _update_eligible_foods(
    foods: DataFrame, updates: DataFrame, is_eligible: Column, status: str
) -> DataFrame:
    """Overwrite eligible foods from `updates` (one row per food id), including null values."""
    update_columns = ["status", "fonte", *VALUE_COLUMNS]
    changes = updates.withColumn("status", F.lit(status)).select(
        "id_alimento", F.struct(*update_columns).alias("_new")
    )
    should_update = F.col("_new").isNotNull() & is_eligible
    return (
        join_hot_keys(foods, changes, ["id_alimento"], "left")
        .withColumns(
            {
                c: F.when(should_update, F.col("_new")[c]).otherwise(F.col(c))
                for c in update_columns
            }
        )
        .drop("_new")
    )


def fill_from_estimates(foods: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply the latest estimate to pending and already estimated foods only."""
    is_eligible = F.col("status").isin(PENDING, ESTIMATED)
    return _update_eligible_foods(
        foods, get_latest_estimates(estimates), is_eligible, ESTIMATED
    )


def fill_from_reviews(foods: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply the latest review to each food, regardless of status."""
    updates = get_latest_reviews(reviews).withColumn("fonte", F.lit(REVIEW_SOURCE))
    return _update_eligible_foods(foods, updates, F.lit(True), REVIEWED)


def apply_estimates(
    foods: DataFrame, estimates: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Deduplicate the dimension and apply estimates and reviews. Reviews take precedence."""
    return (
        foods.distinct()
        .transform(fill_from_estimates, estimates)
        .transform(fill_from_reviews, reviews)
        .withColumn("imprecisao", _normalize_imprecision(F.col("imprecisao")))
    )
