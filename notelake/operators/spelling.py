"""Cluster spelling variants of food names by edit distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once
from notelake.operators.components import connected_components
from notelake.operators.skew import join_hot_keys
from notelake.scratch import stage


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build `node` edges that connect all names one insertion, deletion or substitution apart.

    Each name is indexed by the context (prefix and suffix) around each character and each gap. Two
    names share a context exactly when their edit distance is 1, so linking each to the context's
    minimum node yields the same components as linking all pairs. A context holds at most one name
    per character of the alphabet.

    Contexts are shuffled as 128-bit hashes: each character is hashed with its offset from the start
    (prefix) or end (suffix), and the hashes are XORed. A running XOR computes them all in one pass.
    """
    position, length = F.col("at"), F.col("length")
    name_window = Window.partitionBy("node").orderBy(position)
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    name_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_context, gap_context = [], []
    for half in ("low", "high"):
        left_hash, right_hash = (
            F.xxhash64(F.lit(half), offset, "character")
            for offset in (position, position - length - 1)
        )
        running_xor = F.bit_xor(left_hash.bitwiseXOR(right_hash)).over(running_window)
        context = F.bit_xor(right_hash).over(name_window).bitwiseXOR(running_xor)
        gap_context.append(context.alias(half))
        char_context.append(
            F.when(position > 0, context.bitwiseXOR(left_hash))
            .otherwise(context)
            .alias(half)
        )
    # Prepend a sentinel so that the first gap also follows a character.
    characters = F.posexplode(F.split(F.concat(F.lit("^"), "alimento"), ""))
    candidate_edges = (
        names.repartition(
            int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
        )
        .withColumn("length", evaluate_once(F.length("alimento")))
        .select("node", "length", characters.alias("at", "character"))
        .select(
            "node",
            F.array(F.struct(*char_context), F.struct(*gap_context)).alias("contexts"),
        )
        .select("node", F.inline("contexts"))
        .select(
            "node", F.min("node").over(Window.partitionBy("low", "high")).alias("least")
        )
        .filter(F.col("node") != F.col("least"))
        .distinct()
    )
    target_names = names.select(
        F.col("node").alias("least"), F.col("alimento").alias("other")
    )
    name_pairs = candidate_edges.join(names, "node").join(target_names, "least")
    return name_pairs.filter(F.levenshtein("alimento", "other", 1) == 1).select(
        "node", "least"
    )


def cluster_food_names(items: DataFrame, min_length: int = 5) -> DataFrame:
    """Map each food name to the most frequent name reachable through a chain of single edits.

    Names shorter than `min_length` are not clustered: 'uva' and 'ova' are distinct words, not typos.
    """
    # Node IDs follow the order of preference, so a cluster's minimum node is its canonical name.
    names = stage(
        items.filter(F.col("alimento").isNotNull())
        .groupBy("alimento")
        .agg(F.count("*").alias("mencoes"))
        .orderBy(F.desc("mencoes"), "alimento")
        .withColumn("node", F.monotonically_increasing_id())
    )
    eligible_names = names.filter(F.length("alimento") >= min_length)
    roots = connected_components(_build_single_edit_edges(eligible_names))
    canonical = names.select(
        F.col("node").alias("root"), F.col("alimento").alias("canonical")
    )
    clusters = roots.groupBy("root").count().join(canonical, "root")
    members = roots.unionByName(clusters.select(F.col("root").alias("node"), "root"))
    return names.join(
        join_hot_keys(members, clusters, ["root"]), "node", "left"
    ).select(
        "alimento",
        "mencoes",
        F.coalesce("canonical", "alimento").alias("nome_canonico"),
        (F.zeroifnull("count") + 1).alias("nomes_no_grupo"),
    )
