"""Best-fit packing of documents into training sequences without unnecessary splits.

Spark computes a histogram of piece lengths, `packing_plan` fits patterns to it, and each piece is
assigned a slot in the plan based on its rank by length. Only the histogram and the plan pass
through the driver. Even a skewed length shared by a third of all pieces is spread across tasks.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.llm.packing_plan import Plan, plan_packing
from notelake.llm.running_totals import with_running_total
from notelake.llm.texts import sizes_to_offsets
from notelake.scratch import stage
from notelake.shipping import ship_package


def _build_slots(plan: Plan) -> np.ndarray:
    """Return each pattern slot's repeat count, first sequence id and offset, sorted by length."""
    slots = [
        (length, repeats, first_sequence_id, offset)
        for (pattern, repeats), first_sequence_id in zip(
            plan.items(), sizes_to_offsets(list(plan.values()))
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    ]
    return np.array(sorted(slots), np.int64).reshape(-1, 4).T[1:]


def pack_pieces(
    pieces: DataFrame, sequence_length: int, max_depth: int = 8
) -> DataFrame:
    """Pack rows by `length`, assigning a dense, zero-based `sequence_id` and a contiguous `offset`.

    Fitted patterns hold up to `max_depth` pieces; residual sequences hold as many as fit. Other
    columns are passed through, so drop or hash the token ids first if they aren't needed. Pieces of
    equal length are ordered by row hash for determinism; duplicate rows are packed separately.
    Pieces whose length is null, zero or greater than `sequence_length` get nulls in both columns.
    Empty input produces empty output.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    valid_length = F.when(
        F.col("length").between(1, sequence_length), F.col("length").cast("long")
    )
    indexed_pieces = stage(
        pieces.drop("sequence_id", "offset")
        .select(valid_length.alias("length"), F.struct("*").alias("row"))
        .withColumns(
            {"lot": F.xxhash64("row"), "serial": F.monotonically_increasing_id()}
        )
    )
    histogram = np.zeros(sequence_length + 1, np.int64)
    for size, count in (
        indexed_pieces.dropna(subset="length").groupBy("length").count().collect()
    ):
        histogram[size] = count
    broadcast_slots = spark.sparkContext.broadcast(
        _build_slots(plan_packing(histogram, max_depth))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        repeats, first_sequence_ids, offsets = broadcast_slots.value
        first_ranks = sizes_to_offsets(repeats) + 1
        for batch in batches:
            ranks = batch.to_numpy()
            slot_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
            sequence_ids = (
                first_sequence_ids[slot_indices] + ranks - first_ranks[slot_indices]
            )
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets[slot_indices]], ["sequence_id", "offset"]
            )

    valid_pieces = indexed_pieces.dropna(subset="length").withColumn("one", F.lit(1))
    ranked_pieces = with_running_total(
        valid_pieces, "rank", "one", ["length", "lot", "serial"]
    )
    packed_pieces = ranked_pieces.select("row", assign_slots("rank").alias("place"))
    invalid_pieces = indexed_pieces.filter(F.isnull("length")).select("row")
    return packed_pieces.unionByName(invalid_pieces, allowMissingColumns=True).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and `pieces` metadata in offset order."""
    piece_metadata = F.struct("offset", "length", "doc_id", "piece")
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            F.array_sort(F.collect_list(piece_metadata)).alias("pieces"),
        )
    )
