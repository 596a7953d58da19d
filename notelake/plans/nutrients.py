"""Jobs that populate food nutrients: call a model, load its replies and apply manual reviews."""

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake import schemas, tables
from notelake.functions.keys import surrogate_key
from notelake.operators import estimates, prompts
from notelake.operators.merge import semi_join_keys, anti_join_keys
from notelake.operators.model_calls import Model, ask, read_saved_responses
from notelake.operators.similar_foods import with_similar_foods
from notelake.scratch import staged
from notelake.sources.folders import Folder, ManagedFolder
from notelake.sources.lake import Lake

log = logging.getLogger(__name__)

# Reason codes for a missing estimate: the calls failed, or the replies had no valid entry for the food.
NO_REPLY, LEFT_OUT = "sem_resposta", "omitido"


def store_prompts(
    lake: Lake, foods: DataFrame, template: str = prompts.DEFAULT_TEMPLATE
) -> DataFrame:
    """Store and return one prompt per batch of pending foods, for external model inference."""
    requests = prompts.build_estimate_prompts(
        prompts.filter_pending_foods(foods), template
    )
    return lake.materialize(tables.PROMPTS, requests)


def _store_replies(lake: Lake, calls: DataFrame) -> DataFrame:
    replies = calls.dropna(subset="resposta").withColumn(
        "recebido_em", F.current_timestamp()
    )
    lake.table(tables.REPLIES).append_new(replies, ["resposta_id"])
    return replies


def _read_replies_by_source(lake: Lake, source: str) -> DataFrame:
    return lake.table(tables.REPLIES).read_or_empty().filter(F.col("fonte") == source)


def _filter_unanswered_foods(foods: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the foods whose ID has no accepted estimate in `replies`."""
    accepted_estimates = estimates.accepted(estimates.load_estimates(replies))
    return anti_join_keys(foods, accepted_estimates.select("id_alimento"))


def _explode_food_names(calls: DataFrame) -> DataFrame:
    return calls.select(F.explode("alimentos").alias("nome_alimento"))


def request_estimates(
    lake: Lake,
    foods: DataFrame,
    model: Model,
    source: str,
    *,
    template: str = prompts.DEFAULT_TEMPLATE,
    batch_size: int = prompts.BATCH_SIZE,
    parallel_calls: int | None = None,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> None:
    """Call `model` for the pending foods, with similar foods as context, and store its replies.

    `source` identifies the model. Foods it has already estimated are never requested again, even if
    that run was interrupted. A failing call is tried up to `attempts` times, and the same limit
    applies to re-prompting for foods omitted from the replies. Foods still without an estimate are
    quarantined with a reason code and retried on the next run. At most `parallel_calls` calls run
    concurrently, by default one per core.
    """
    spark = lake.spark
    unfinished_runs = Folder(spark, f"{lake.root}/state/receipts")
    if unfinished_runs.names():
        _store_replies(lake, read_saved_responses(spark, unfinished_runs.path))

    checkpoint_folder = ManagedFolder(spark, unfinished_runs.path, "run")
    failed_calls = schemas.create_empty_df(spark, schemas.MODEL_CALLS)
    pending = _filter_unanswered_foods(
        prompts.filter_pending_foods(foods), _read_replies_by_source(lake, source)
    )
    with ExitStack() as stack:
        requested = remaining = stack.enter_context(
            staged(with_similar_foods(pending, foods))
        )
        for attempt in range(attempts):
            if remaining.isEmpty():
                break
            attempt_id = F.lit(f"{checkpoint_folder.name}-{attempt}")
            requests = (
                prompts.build_estimate_prompts(remaining, template, batch_size)
                .withColumn("fonte", F.lit(source))
                .withColumn("resposta_id", surrogate_key(attempt_id, F.col("prompt")))
                .repartition(parallel_calls or spark.sparkContext.defaultParallelism)
            )
            calls = ask(requests, model, checkpoint_folder, attempts, backoff_seconds)
            calls = stack.enter_context(staged(calls))
            replies = _store_replies(lake, calls)
            failed_calls = failed_calls.unionByName(calls.filter(F.isnull("resposta")))
            remaining = _filter_unanswered_foods(
                semi_join_keys(remaining, _explode_food_names(replies)), replies
            )
            remaining = stack.enter_context(staged(remaining))
        failed_foods = semi_join_keys(
            requested, _explode_food_names(failed_calls)
        ).withColumn("motivo", F.lit(NO_REPLY))
        unestimated = remaining.withColumn("motivo", F.lit(LEFT_OUT)).unionByName(
            failed_foods
        )
        unestimated = unestimated.withColumn("fonte", F.lit(source))
        lake.replace_all(
            {tables.FAILED_PROMPTS: failed_calls, tables.UNESTIMATED_FOODS: unestimated}
        )
    log.info(
        "%d foods are left without an estimate",
        lake.read(tables.UNESTIMATED_FOODS).count(),
    )
    checkpoint_folder.remove()


def store_estimates(lake: Lake, replies: DataFrame) -> DataFrame:
    """Store and return the accepted estimates from the replies, and quarantine the rest."""
    with staged(estimates.load_estimates(replies)) as parsed:
        lake.replace_all(
            {
                tables.ESTIMATES: estimates.accepted(parsed),
                tables.REJECTED_ESTIMATES: estimates.get_rejected_estimates(parsed),
            }
        )
    return lake.read(tables.ESTIMATES)


def fill_foods(lake: Lake, replies: DataFrame, reviews: DataFrame) -> None:
    """Apply estimates and reviews to the food dimension, quarantining bad replies and unknown IDs.

    The current estimates table is shared with the streaming job and is written first, so that
    neither job overwrites a newer estimate from the other.
    """
    accepted_estimates = store_estimates(lake, replies)
    foods = lake.read(tables.FOODS)
    candidates = accepted_estimates.unionByName(
        lake.table(tables.CURRENT_ESTIMATES).read_or_empty()
    )
    current_estimates = lake.materialize(
        tables.CURRENT_ESTIMATES, estimates.get_latest_estimates(candidates)
    )
    lake.replace_all(
        {
            tables.FOODS: estimates.apply_estimates(foods, current_estimates, reviews),
            tables.UNMATCHED_ESTIMATES: estimates.filter_unknown_food_ids(
                accepted_estimates, foods
            ),
            tables.UNMATCHED_REVIEWS: estimates.filter_unknown_food_ids(
                reviews, foods
            ).distinct(),
        }
    )


def upsert_reviews(lake: Lake, reviews: DataFrame) -> None:
    """Upsert reviews into the food dimension as is, inserting rows for unknown foods."""
    lake.table(tables.FOODS).upsert(
        estimates.prepare_review_upserts(reviews), ["id_alimento"]
    )


def with_stored_replies(lake: Lake, replies: DataFrame) -> DataFrame:
    """Union the input replies with those stored by `request_estimates`."""
    stored = lake.table(tables.REPLIES).read_or_empty()
    return replies.unionByName(stored.select(*schemas.REPLIES.names))
