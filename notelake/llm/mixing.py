"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative size up to and including it, divided by the source's target. Sorting by
finish time interleaves the sources so that every segment of the mix has the target proportions.
The mix ends when the budget is exhausted. No Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.llm.running_totals import with_running_total
from notelake.llm.texts import word_count
from notelake.operators.skew import join_hot_keys, repartition_scan
from notelake.scratch import stage

# Uses of duplicate rows are bucketed by ranges of 2**16 input rows. Buckets with more than FEW_USES
# uses are repartitioned across all tasks, which does not affect the result.
BUNDLE_BITS, FEW_USES = 16, 16


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`."""

    sized: DataFrame  # one row per input row
    targets: DataFrame  # one row per source
    schedule: DataFrame  # one row per use of a document

    def report(self) -> DataFrame:
        """Return usage statistics for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken`, `uses` and `source`.
        """
        use_counts = self.schedule.groupBy("serial").count()
        uses = F.coalesce("count", F.lit(0))
        df = join_hot_keys(
            self.sized.join(use_counts, "serial", "left"), self.targets, ["source"]
        )
        return df.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            (uses * F.col("size")).alias("taken"),
            uses.alias("uses"),
            "source",
        )

    def documents(self, docs: DataFrame, in_order: bool = False) -> DataFrame:
        """Return each row of `docs` once per scheduled use, with its columns unchanged.

        Rows with the same id, source and text share one representative, whose replication is
        spread across tasks. Sorting into mix order with `in_order` shuffles the texts a second time.
        """
        unique_docs = docs.select(
            _document_key(), F.struct("*").alias("row")
        ).dropDuplicates(["identity"])
        uses = self.schedule.withColumn("bundle", F.shiftright("serial", BUNDLE_BITS))
        buckets = stage(
            uses.groupBy("identity", "bundle").agg(F.array_agg("mixed").alias("ends"))
        )
        is_large = F.size("ends") > FEW_USES
        small_buckets, large_buckets = (
            unique_docs.join(buckets.filter(condition), "identity")
            for condition in (~is_large, is_large)
        )
        # Set the partition count, as AQE coalesces by bytes and would merge buckets into one task.
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rebalanced = small_buckets.unionByName(
            large_buckets.repartition(num_partitions, "identity", "bundle")
        )
        mixed_docs = rebalanced.select("row", F.explode("ends").alias("mixed"))
        return (mixed_docs.orderBy("mixed") if in_order else mixed_docs).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with null last."""
    sources = docs.select("source").distinct()
    sources = sources.select(
        "source", F.isnull("source").alias("unnamed"), F.lit(1).alias("one")
    )
    ranked_sources = with_running_total(sources, "number", "one", ["unnamed", "source"])
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source",
        F.get(F.lit([*map(float, weight_cycle)]), weight_index).alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_uses: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any amount that exceeds a source's capacity.

    Uses Newton's method on the allocation per unit of weight, which converges in a few small scans.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_uses)
    unit_allocation = 0.0
    while True:
        is_saturated = capacity <= weight * unit_allocation
        saturated_capacity, unsaturated_weight = (
            sources.filter(weight > 0)
            .agg(
                F.sum(F.when(is_saturated, capacity).otherwise(0.0)),
                F.sum(F.when(~is_saturated, weight)),
            )
            .first()
        )
        next_allocation = (
            (budget - saturated_capacity) / unsaturated_weight
            if unsaturated_weight
            else unit_allocation
        )
        if next_allocation <= unit_allocation:
            return sources.withColumn(
                "target", F.least(capacity, weight * unit_allocation)
            )
        unit_allocation = next_allocation


def _schedule_uses(
    doc_sizes: DataFrame, targets: DataFrame, budget: float, max_uses: int, seed: int
) -> DataFrame:
    """Return the document uses that fit the budget, with the inclusive running size in `mixed`."""
    size, target = F.col("size"), F.col("target")
    num_epochs = F.least(F.ceil(target / F.col("source_size")), F.lit(max_uses))
    queued = (
        join_hot_keys(
            doc_sizes.filter(size > 0), targets.filter(target > 0), ["source"]
        )
        .withColumn("pass", F.explode(F.sequence(F.lit(1), num_epochs)))
        .withColumn("lot", F.xxhash64("identity", "pass", F.lit(seed)))
    )
    running_totals = with_running_total(
        queued, "sent", "size", ["pass", "lot", "serial"], ["source"]
    )
    # Stop each source once it reaches its target, so it can't consume budget left by the others.
    finish_times = running_totals.filter(F.col("sent") - size < target).select(
        "serial",
        "identity",
        "source",
        "size",
        (F.col("sent") / target).alias("finish_time"),
    )
    interleaved = with_running_total(
        finish_times, "mixed", "size", ["finish_time", "source"]
    )
    return interleaved.filter(F.col("mixed") <= budget)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_uses: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Mix documents by the per-source `weight` in `weights`. `docs` also needs a `source` column.

    The budget is `budget_share` times the total `size` of all documents (word count by default).
    Documents are used at most `max_uses` times and never truncated, so each source ends within one
    document of its target. The mix is deterministic for a given seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and a
    source listed more than once gets its maximum weight. Documents without a positive size are
    never used. Duplicate rows are queued separately. Ties in finish time are broken by source.
    Empty input produces empty output.
    """
    if budget_share < 0 or max_uses < 1:
        raise ValueError(
            "the budget can't be negative, and max_uses must be at least 1"
        )
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_sizes = stage(
        repartition_scan(docs).select(
            row_id, _document_key(), "source", size.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sanitized_weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    weights = weights.groupBy("source").agg(F.max(sanitized_weight).alias("weight"))
    sources = stage(
        join_hot_keys(source_sizes, weights, ["source"], "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(sources, budget, max_uses)
    return MixResult(
        doc_sizes, targets, _schedule_uses(doc_sizes, targets, budget, max_uses, seed)
    )
