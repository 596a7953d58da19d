"""Exact deduplication by a 128-bit content hash, verified by full-text comparison.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
Hashing identifies most documents as unique without comparing texts. Only documents that share a
hash are grouped by content, so a collision can never merge different texts. Partial aggregation
before each shuffle avoids hot keys even for heavily duplicated texts. No Python runs on executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notelake.operators.skew import join_hot_keys, repartition_scan
from notelake.scratch import stage

# Matches any whitespace run except a single space, which is already normalized.
UNNORMALIZED_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


def _normalize_content(text_col: str) -> Column:
    return F.regexp_replace(
        F.coalesce(text_col, F.lit("")), UNNORMALIZED_WHITESPACE_PATTERN, " "
    ).alias("content")


def _dedup_sort_key(id_col: str, tie_break: Column) -> Column:
    """Build a sort key whose minimum identifies the row to keep."""
    return F.struct(
        F.isnull(id_col), F.col(id_col).alias("doc_id"), tie_break.alias("tie_break")
    )


def _find_candidate_ids(hashed_docs: DataFrame) -> DataFrame:
    """Return the distinct ids of rows that share a hash with another row."""
    duplicate_hashes = (
        hashed_docs.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = join_hot_keys(hashed_docs, duplicate_hashes, ["hash"], "left_semi")
    return stage(candidates.select(F.col("doc_id").alias("suspect_id")).distinct())


def _join_candidate_ids(df: DataFrame, candidate_ids: DataFrame, how: str) -> DataFrame:
    return df.join(candidate_ids, F.col("doc_id").eqNullSafe(F.col("suspect_id")), how)


def find_duplicate_groups(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Each group keeps exactly one row: the one with the smallest id, nulls last. Repeated rows count
    as separate group members. Null and empty texts form one group. The digest is computed on the
    normalized text. Empty input produces empty output.
    """
    df = repartition_scan(docs.select("doc_id", "text"))
    content = F.col("content")
    hash_expr = content_hash(content).alias("hash")
    digest = F.sha2(content, 256).alias("text_sha256")
    hashed_docs = stage(
        df.select("doc_id", _normalize_content("text")).select(
            "doc_id", hash_expr, digest
        )
    )
    candidate_ids = _find_candidate_ids(hashed_docs)
    unique_docs = _join_candidate_ids(hashed_docs, candidate_ids, "left_anti").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    candidates = stage(
        _join_candidate_ids(df, candidate_ids, "left_semi")
        .select("doc_id", _normalize_content("text"))
        .select("*", hash_expr, F.monotonically_increasing_id().alias("serial"))
    )
    groups = candidates.groupBy("hash", "content").agg(
        F.min(_dedup_sort_key("doc_id", F.col("serial"))).alias("first"),
        F.count("*").alias("group_size"),
    )
    resolved_candidates = join_hot_keys(candidates, groups, ["hash", "content"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("first.tie_break")).alias("kept"),
        digest,
    )
    return unique_docs.unionByName(resolved_candidates)


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with all columns and original text.

    Both branches reuse one shuffle of the documents, which is avoided entirely when the candidate
    ids are small enough to broadcast.
    """
    hash_expr = content_hash(F.col("content")).alias("hash")
    normalized_docs = repartition_scan(docs.select("doc_id", "text")).select(
        "doc_id", _normalize_content("text")
    )
    candidate_ids = _find_candidate_ids(
        stage(normalized_docs.select("doc_id", hash_expr))
    )
    df = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = (
        _join_candidate_ids(df, candidate_ids, "left_semi")
        .select("*", _normalize_content("row.text"))
        .groupBy(hash_expr, "content")
        .agg(
            F.min_by("row", _dedup_sort_key("doc_id", F.xxhash64("row.text"))).alias(
                "row"
            )
        )
    )
    unique_docs = _join_candidate_ids(df, candidate_ids, "left_anti")
    return unique_docs.select("row").union(deduplicated.select("row")).select("row.*")
