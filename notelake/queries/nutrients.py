"""Populate food nutrients from language model estimates and human reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notelake import tables
from notelake.operators import estimates, prompts, similar_foods
from notelake.operators.foods import IDENTITY_COLUMNS
from notelake.operators.model_calls import Model, create_baseline_model
from notelake.plans import nutrients
from notelake.reports import curation
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake


def estimate_requests(
    spark: SparkSession, data_dir: str, template: str = prompts.DEFAULT_TEMPLATE
) -> DataFrame:
    """Store prompts for the pending foods and return the foods parsed back from those prompts."""
    foods = Inputs(spark, data_dir).read("d_alimento")
    stored_prompts = nutrients.store_prompts(Lake.scratch(spark), foods, template)
    return prompts.extract_requested_foods(stored_prompts, template)


def retrieve_similar_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three known foods by name similarity for each pending food."""
    return similar_foods.retrieve_similar_foods(
        Inputs(spark, data_dir).read("d_alimento")
    )


def estimate_nutrients_with_model(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    source: str = "similares",
) -> DataFrame:
    """Query a model and return each pending food with its estimate from the stored replies.

    Foods without an estimate have their quarantine reason in `motivo`. If `model` is omitted, the
    offline baseline answers from the similar foods in each prompt. All writes go to a scratch lake.
    """
    lake = Lake.scratch(spark)
    foods = Inputs(spark, data_dir).read("d_alimento")
    nutrients.request_estimates(lake, foods, model or create_baseline_model(), source)
    replies = lake.table(tables.REPLIES).read_or_empty()
    latest_estimates = estimates.get_latest_estimates(
        estimates.accepted(estimates.load_estimates(replies))
    )
    quarantine_reasons = lake.read(tables.UNESTIMATED_FOODS).select(
        "nome_alimento", "motivo"
    )
    return (
        prompts.filter_pending_foods(foods)
        .join(latest_estimates, "id_alimento", "left")
        .join(quarantine_reasons, "nome_alimento", "left")
        .select(
            *IDENTITY_COLUMNS,
            "resposta_id",
            "fonte",
            *estimates.VALUE_COLUMNS,
            "motivo"
        )
    )


def load_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the model's replies as an accepted estimate or a rejection reason."""
    lake = Lake.scratch(spark)
    accepted = nutrients.store_estimates(
        lake, Inputs(spark, data_dir).read("respostas_estimativa")
    )
    return (
        accepted.withColumn("situacao", F.lit(estimates.ACCEPTED))
        .unionByName(lake.read(tables.REJECTED_ESTIMATES), allowMissingColumns=True)
        .select(
            "resposta_id",
            "posicao",
            "situacao",
            "id_alimento",
            *estimates.VALUE_COLUMNS
        )
    )


def apply_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the food dimension from estimates and reviews, with reviews taking precedence."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    lake.table(tables.FOODS).replace(inputs.read("d_alimento"))
    replies = inputs.read("respostas_estimativa")
    reviews = inputs.read("revisoes_alimento")
    nutrients.fill_foods(lake, replies, reviews)
    return lake.read(tables.FOODS)


def upsert_food_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reviews by key and return the updated food dimension."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    lake.table(tables.FOODS).replace(inputs.read("d_alimento"))
    nutrients.upsert_reviews(lake, inputs.read("revisoes_alimento"))
    return lake.read(tables.FOODS)


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calorie error against human reviews, by model and self-reported imprecision."""
    inputs = Inputs(spark, data_dir)
    accepted = estimates.accepted(
        estimates.load_estimates(inputs.read("respostas_estimativa"))
    )
    return curation.estimate_accuracy(accepted, inputs.read("revisoes_alimento"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending and low-confidence foods for review, most consumed first."""
    table_names = ("notas_nutricao_enriquecida", "d_alimento", "dlq_alimento")
    return curation.review_queue(*map(Inputs(spark, data_dir).read, table_names))
