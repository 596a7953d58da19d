"""Streaming jobs that maintain the food dimension and its unit conflicts.

Tables support only one writer at a time, so run the two jobs that write the dimension sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from notelake import tables
from notelake.concurrency import run_concurrently
from notelake.operators import estimates
from notelake.operators.foods import find_alternative_units, count_units
from notelake.plans.warehouse import append_new_foods
from notelake.scratch import staged
from notelake.sources.lake import Lake
from notelake.streaming.runner import start_stream


def stream_new_foods(
    lake: Lake, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each new food to the dimension, using its most frequent unit in its first batch."""
    return start_stream(
        lake,
        "new_foods",
        items,
        lambda batch_df, _: append_new_foods(lake, batch_df),
        interval,
    )


def stream_unit_conflicts(
    lake: Lake, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of alternative units whose counts, unlike the DLQ's, update on every item.

    The stateful aggregation runs in update mode and emits only changed counts, so only the
    affected foods are re-ranked.
    """
    counts_table = lake.table(tables.UNIT_COUNTS)
    conflicts_table = lake.table(tables.UNIT_CONFLICTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, lake.spark) as changes_df:
            counts_table.replace_keys(changes_df, changes_df)
            affected_foods_df = changes_df.select("alimento").distinct()
            conflicts_df = find_alternative_units(
                counts_table.read_keys(affected_foods_df)
            )
            conflicts_table.replace_keys(
                affected_foods_df.toDF("nome_alimento"), conflicts_df
            )

    return start_stream(
        lake, "unit_conflicts", count_units(items), process_batch, interval, "update"
    )


def stream_apply_estimates(
    lake: Lake, replies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply model estimates to unreviewed foods in the dimension and quarantine invalid replies.

    Both this job and the batch job persist the current estimate for each food, so a late-arriving
    older estimate can't overwrite a newer one.
    """
    foods_table = lake.table(tables.FOODS)
    estimates_table = lake.table(tables.CURRENT_ESTIMATES)
    quarantine_table = lake.table(tables.REJECTED_ESTIMATES)

    def upsert_estimates(new_df: DataFrame) -> None:
        candidates_df = new_df.unionByName(
            estimates_table.read_keys(new_df.select("id_alimento"))
        )
        with staged(estimates.get_latest_estimates(candidates_df)) as latest_df:
            estimates_table.replace_keys(latest_df, latest_df)
            foods_df = foods_table.read_keys(latest_df.select("id_alimento"))
            foods_table.replace_keys(
                latest_df, estimates.fill_from_estimates(foods_df, latest_df)
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(estimates.load_estimates(batch_df), lake.spark) as estimates_df:
            rejected_df = estimates.get_rejected_estimates(estimates_df)
            run_concurrently(
                lake.spark,
                lambda: upsert_estimates(estimates.accepted(estimates_df)),
                lambda: quarantine_table.append_new(
                    rejected_df, ["resposta_id", "posicao"]
                ),
            )

    if not foods_table.exists():
        raise FileNotFoundError(
            f"{tables.FOODS} has not been written to {foods_table.path}"
        )
    return start_stream(lake, "apply_estimates", replies, process_batch, interval)
