"""Queries that run each operator with production settings, given a session and a table folder.

The folder holds `documents`, `labels`, `embeddings` and `pages`, each as `NAME.parquet`. By
default, tokenizer files are loaded from the folder set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notelake.llm.exact_dedup import find_duplicate_groups
from notelake.llm.labelled import classify
from notelake.llm.language_model import train_language_model
from notelake.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from notelake.llm.packing import pack_pieces
from notelake.llm.quality import train_quality_classifier
from notelake.llm.simhash import find_near_duplicate_groups
from notelake.llm.token_counts import count_tokens
from notelake.llm.token_ids import tokenize_into_pieces
from notelake.llm.toxicity import train_toxicity_classifier
from notelake.llm.vector_search import quantize, find_top_inner_products
from notelake.llm.warc import read_archives, write_archives
from notelake.scratch import create_scratch_folder

SEQUENCE_LENGTH, END_ID = 4096, 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_USES = 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `{name}.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_classifier_holdout() -> Column:
    return _is_in_fold(1, 3)


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `label_col` from `labels` as `label`, excluding the one-third holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_is_classifier_holdout())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def build_production_mix(docs: DataFrame) -> MixResult:
    """Mix sources to 1.5x the corpus, with cyclic weights 5, 2, 1 and up to 2 uses per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_USES
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with its token ids replaced by a checksum."""
    tokenizer_path = _tokenizer(PACKING_TOKENIZER, tokenizer_folder)
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return every document piece with its position in a 4,096-token sequence."""
    return build_packing_layout(
        read_table(spark, folder, "documents"), tokenizer_folder
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    vector = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return find_top_inner_products(queries, vectors, NEIGHBOURS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every page through WARC archives, failing on any unreadable data."""
    archive_path = create_scratch_folder(spark).path
    write_archives(
        read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0
    )
    fault_check = F.assert_true(
        F.isnull("fault"), F.concat_ws(": ", "path", "offset", "fault")
    )
    records = read_archives(spark, archive_path).filter(fault_check.isNull())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    return build_production_mix(read_table(spark, folder, "documents")).report()


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging those over the sequence length."""
    model_path = _tokenizer(COUNTING_TOKENIZER, tokenizer_folder)
    counts = count_tokens(read_table(spark, folder, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_duplicate_groups(read_table(spark, folder, "documents"))


def _with_holdout_flag(scores: DataFrame) -> DataFrame:
    held_out = _is_classifier_holdout().alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_classifier(
        docs, read_training_labels(spark, folder, "quality")
    )
    return _with_holdout_flag(classify(docs, model, QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_classifier(
        docs, read_training_labels(spark, folder, "toxic")
    )
    return _with_holdout_flag(classify(docs, model, TOXICITY_THRESHOLD))
