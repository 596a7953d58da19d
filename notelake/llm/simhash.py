"""Near-duplicate detection by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance exactly when their Hamming balls of half that
radius intersect. Each distinct fingerprint therefore emits every variant in its ball, and a shuffle
on the variant co-locates every close pair. A variant cannot become a hot key, regardless of skew:
its number of distinct fingerprints is bounded by the ball size, which is 65 for a distance of 2.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from notelake.llm.texts import map_text_blocks
from notelake.operators.components import connected_components
from notelake.operators.skew import join_hot_keys, repartition_scan
from notelake.scratch import stage

FINGERPRINT_BITS = 64
SEED = 42
# Larger distances need at least 43,745 variants per fingerprint.
MAX_DISTANCE = 4


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(
        b"".join(_compute_fingerprint(text, shingle_words) for text in encoded), "<i8"
    )


def _generate_flip_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most `radius` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified `(bits, hub)` edges between distinct fingerprints within `max_distance`.

    Fingerprints that share a variant are linked only to the one nearest to it (the hub), rather
    than pairwise. This preserves the connected components: a close pair also shares a variant
    halfway between them, and that variant's hub is close to both.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    bits = F.col("bits")
    flip = F.col("flip")
    hub = F.col("hub")
    flip_masks = F.lit(_generate_flip_masks((max_distance + 1) // 2)).cast(
        "array<long>"
    )
    # The input is small but explodes into many variants, so a scan alone would give too few tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.repartition(num_partitions, bits)
        .select(bits, F.explode(flip_masks).alias("flip"))
        .select(bits.bitwiseXOR(flip).alias("variant"), "flip")
    )
    variant_window = (
        Window.partitionBy("variant")
        .orderBy(F.bit_count(flip), flip)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        variants.withColumn("hub_flip", F.first(flip).over(variant_window))
        .filter(flip != F.col("hub_flip"))
        .select(
            F.col("variant").bitwiseXOR(flip).alias("bits"),
            F.col("variant").bitwiseXOR(F.col("hub_flip")).alias("hub"),
        )
        .distinct()
        .filter(F.bit_count(bits.bitwiseXOR(hub)) <= max_distance)
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity` and `bits`, plus its group's `root` and `first_id`, if any."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    bits = map_text_blocks(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    hashed_docs = stage(
        repartition_scan(docs.select("doc_id", "text")).select(
            _document_key(), bits.alias("bits")
        )
    )
    aggregates = F.min("identity.doc_id").alias("id"), F.count("*").alias("rows")
    fingerprints = stage(hashed_docs.groupBy("bits").agg(*aggregates))
    roots = connected_components(
        find_near_duplicate_edges(fingerprints.select("bits"), max_distance)
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "bits"), "bits", "left"
    ).withColumn("root", F.coalesce("root", "bits"))
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("id").alias("first_id"), F.sum("rows").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    group_lookup = stage(
        join_hot_keys(with_roots.select("bits", "root"), groups, ["root"])
    )
    return hashed_docs.join(group_lookup, "bits", "left")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `group_size` for each document.

    Text is ASCII-lowercased before shingling, and a text shorter than `shingle_words` forms a
    single shingle. Documents are linked if their fingerprints differ in at most `max_distance`
    bits. `component_id` is the smallest id in the component, and is null only if all its ids are.
    A text with no words has fingerprint zero. Duplicate input rows are preserved, and empty input
    gives an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        F.coalesce("first_id", "identity.doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
    is_canonical = F.col("identity.doc_id").eqNullSafe(F.col("first_id"))
    members = stage(
        _assign_components(docs, shingle_words, max_distance)
        .filter(F.col("root").isNotNull())
        .select("identity", "root", is_canonical.alias("is_first"))
        .distinct()
    )
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    canonical_docs = (
        keyed_docs.join(members.filter("is_first"), "identity")
        .groupBy("root")
        .agg(F.min_by("row", "identity.text_hash").alias("row"))
    )
    singletons = keyed_docs.join(members, "identity", "left_anti")
    return singletons.select("row").union(canonical_docs.select("row")).select("row.*")
