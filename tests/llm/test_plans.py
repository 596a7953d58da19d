"""Tests for the physical plan properties that let the operators scale to a large corpus."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from notelake.llm import queries
from notelake.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from notelake.llm.language_model import train_language_model
from notelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from notelake.llm.texts import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_workers
from notelake.scratch import stage
from tests.support import rows_of, settings
from tests.test_physical_plans import LARGE_DATA_CONF, get_executed_plan

SMALL_PARTITIONS_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"
}


@pytest.fixture(scope="module")
def hot_corpus(spark):
    """Build a skewed synthetic corpus in which a third of the documents share the same text."""
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    df = spark.range(30_000, numPartitions=8)
    return stage(df.select(F.col("id").alias("doc_id"), text.alias("text")))


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_shuffles_documents_once(spark, hot_corpus, drop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped = drop(hot_corpus)
        plan = get_executed_plan(deduped)
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert deduped.count() == 20_001


def test_large_duplicate_group_uses_skew_join_without_python_udfs(spark, hot_corpus):
    with settings(spark, SMALL_PARTITIONS_CONF):
        plan = get_executed_plan(find_duplicate_groups(hot_corpus))
    assert "skew=true" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_hot_fingerprint_uses_skew_join(spark, hot_corpus):
    with settings(spark, SMALL_PARTITIONS_CONF):
        plan = get_executed_plan(find_near_duplicate_groups(hot_corpus))
    assert "skew=true" in plan


def test_mix_spreads_heavily_duplicated_row_across_partitions(spark, hot_corpus):
    docs = hot_corpus.withColumn("source", F.lit("only"))
    docs = docs.withColumn("doc_id", F.when(F.col("text") != "copy", F.col("doc_id")))
    mixed = queries.build_production_mix(docs).documents(docs)
    assert (
        get_executed_plan(mixed).count("ReadSchema: struct<doc_id:bigint,text:string>")
        == 1
    )
    rows = rows_of(mixed.select("text", F.spark_partition_id()))
    duplicate_counts = Counter(
        partition_id for text, partition_id in rows if text == "copy"
    )
    assert len(rows) == 45_000
    assert max(duplicate_counts.values()) < 0.6 * duplicate_counts.total()


def test_single_source_schedule_is_spread_across_partitions(spark, hot_corpus):
    docs = hot_corpus.withColumn("source", F.lit("only"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        schedule = queries.build_production_mix(docs).schedule
        sizes = [
            size
            for _, size in schedule.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 45_000
    assert len(sizes) > 2


def test_scoring_tokenizes_and_shuffles_each_block_once(hot_corpus):
    plan = get_executed_plan(
        train_language_model(hot_corpus, burn_in=1, samples=1).score(hot_corpus)
    )
    assert plan.count("MapInArrow") == plan.count("ReusedExchange") == 1


def test_arrow_batch_size_is_capped_unless_session_overrides_it(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts = spark.range(200, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    max_batch_bytes = (
        texts.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
    )
    assert max_batch_bytes < 1.1 * BATCH_BYTES
    with settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
