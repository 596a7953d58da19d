"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Null text is
treated as empty, long text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from notelake.llm import queries
from notelake.llm.exact_dedup import drop_exact_duplicates
from notelake.llm.labelled import filter_by_prediction
from notelake.llm.quality import train_quality_classifier
from notelake.llm.simhash import drop_near_duplicates
from notelake.scratch import shuffles_released, stage
from notelake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at or above the quality threshold, or all if there are no labels."""
    model = train_quality_classifier(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return filter_by_prediction(docs, model, queries.QUALITY_THRESHOLD, label=1)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id, even among identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; null ids sort last."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix. Null counts as a source; documents without words are dropped."""
    return queries.build_production_mix(docs).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk to a sequence. Every copy of an upsampled document is packed."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with shuffles_released(spark):
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
