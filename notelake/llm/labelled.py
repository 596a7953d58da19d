"""Shared text classifier utilities for bounded training samples and corpus scoring."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.llm.texts import map_text_blocks, sanitize_text
from notelake.operators.skew import repartition_scan
from notelake.scratch import staged


class Classifier(Protocol):
    """A fitted binary classifier of fixed size."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def _sample_ids_per_label(labels: DataFrame, max_docs: int) -> DataFrame:
    """Sample up to `max_docs` ids per label, downsampling before the single-task limit."""
    label_counts = dict(labels.groupBy("label").count().collect())
    hashed_ids = labels.withColumn("lot", F.xxhash64("doc_id"))
    negatives, positives = (
        hashed_ids.filter(F.col("label") == label)
        .filter(F.pmod("lot", F.lit(label_counts.get(label, 1))) < 2 * max_docs)
        .orderBy("lot")
        .limit(max_docs)
        for label in (0, 1)
    )
    return negatives.union(positives)


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect distinct, untruncated texts and labels, up to `max_docs` and `max_bytes` per label.

    `labels` has `doc_id` and a `label` of 0 or 1. Other labels, null ids, and ids or texts with
    conflicting labels are excluded. Sampling uses a hash of the id, so it is deterministic.
    """
    is_consistent = F.col("label") == F.col("highest")
    label_bounds = F.min("label").alias("label"), F.max("label").alias("highest")
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*label_bounds)
        .filter(is_consistent)
        .drop("highest")
    )
    with staged(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ) as matched_labels:
        sampled_docs = (
            docs.select("doc_id", "text")
            .join(
                F.broadcast(_sample_ids_per_label(matched_labels, max_docs)), "doc_id"
            )
            .groupBy(sanitize_text().alias("text"))
            .agg(*label_bounds)
            .filter(is_consistent & (F.octet_length("text") <= max_bytes))
            .select("text", "label", F.xxhash64("text").alias("lot"))
        )
        with staged(sampled_docs.withColumn("bytes", F.octet_length("text"))) as texts:
            window = "OVER (PARTITION BY label ORDER BY lot)"
            within_limits = F.expr(
                f"sum(bytes) {window} <= {max_bytes} AND count(*) {window} <= {max_docs}"
            )
            selected_hashes = texts.select("lot", within_limits.alias("fits")).filter(
                "fits"
            )
            sample = (
                texts.join(F.broadcast(selected_hashes), "lot", "left_semi")
                .toArrow()
                .sort_by("lot")
            )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _predict_probability(docs: DataFrame, model: Classifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_blocks(
        docs.sparkSession,
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
    )


def classify(docs: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1] and `predicted` (1 if `score >= threshold`) per document.

    The score depends only on the full text; null text is scored as empty. Rows with null or
    duplicate ids each produce an output row. Empty input produces empty output.
    """
    df = repartition_scan(docs.select("doc_id", "text"))
    scored = df.select("doc_id", _predict_probability(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_prediction(
    docs: DataFrame, model: Classifier, threshold: float, label: int
) -> DataFrame:
    """Return the documents for which `classify` predicts `label`, with all their columns."""
    return repartition_scan(docs).filter(
        (_predict_probability(docs, model) >= threshold) == bool(label)
    )
