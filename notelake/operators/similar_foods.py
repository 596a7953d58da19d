"""Exact top-k name similarity search from pending foods to known foods.

Similarity is the Jaccard index of two names' words. Branded variants ('arroz light X', 'arroz
light Y', ...) are all similar to each other, so enumerating similar pairs is quadratic. Instead:

* Known foods are indexed by every large enough subset of their words, and each subset keeps only
  its top k foods: fewest words first, then by the tie-breakers. A pending food looks up its own
  subsets. This pruning is lossless, because a food dropped from the subset it shares with the
  pending food is outranked by the k that were kept. Only subsets of the most frequent words are
  shuffled. For the rest, a name is shuffled once per uncommon word and then expanded into subsets.
* A name with too many words to enumerate its subsets, such as a pasted recipe, is indexed by small
  sets of its rarest words (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006, extended to
  multiple words). Pairs that also pass the length and positional filters are scored exactly once.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notelake.functions.text import words
from notelake.operators.foods import (
    ESTIMATED,
    PENDING,
    REVIEWED,
    UNIT_COLUMN,
    deduplicate_foods_by_name,
)
from notelake.operators.ranking import first_per_group
from notelake.operators.skew import COMMON_KEYS, join_hot_keys
from notelake.schemas import NUTRIENTS
from notelake.scratch import stage

# Names with up to this many words are indexed by their subsets, of which there are up to 2^n - 1.
MAX_SUBSET_WORDS = 8
# A word is rare if it occurs in at most this many names. None of these limits affects the result.
MAX_RARE_NAMES = 32
# Approximate cap on subsets per task. Spark would size tasks by the much smaller unexploded input.
SUBSETS_PER_TASK = 500_000
# Maximum word count of a pair's longer name -> words per blocking key. Wider keys yield fewer
# candidates, but enumerating them is only affordable for fairly short names.
BLOCKING_WORDS = {14: 4, 24: 3, 96: 2, math.inf: 1}

KNOWN_FOOD_COLUMNS = ["nome_similar", "revisado", "caloria"]


def _tie_breakers() -> list[Column]:
    return [F.desc("revisado"), F.asc("nome_similar")]


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("known_size") - overlap)


def _filter_comparable_foods(foods: DataFrame) -> DataFrame:
    """Return the pending and known foods that have a unit."""
    status = F.col("status")
    has_values = status.isin(ESTIMATED, REVIEWED) & F.col("caloria").isNotNull()
    return foods.filter(
        F.col(UNIT_COLUMN).isNotNull() & ((status == PENDING) | has_values)
    )


def _tokenize_names(foods: DataFrame) -> DataFrame:
    """Add each name's sorted distinct `words` and their count, dropping names with no words."""
    return (
        foods.withColumn(
            "words", F.sort_array(F.array_distinct(words(F.col("nome_alimento"))))
        )
        .withColumn("size", F.size("words"))
        .filter(F.col("size") > 0)
    )


def _select_pending(names: DataFrame, *columns: Column | str) -> DataFrame:
    return names.filter(F.col("status") == PENDING).select(
        UNIT_COLUMN, "nome_alimento", "size", *columns
    )


def _select_known(names: DataFrame, *columns: Column | str) -> DataFrame:
    return names.filter(F.col("status") != PENDING).select(
        UNIT_COLUMN,
        F.col("nome_alimento").alias("nome_similar"),
        (F.col("status") == REVIEWED).alias("revisado"),
        "caloria",
        F.col("size").alias("known_size"),
        *columns,
    )


def _explode_word_subsets(
    names: DataFrame, threshold: float, given: int = 0
) -> DataFrame:
    """Emit one row per `subset` of `words` that can meet `threshold` with `given` extra words."""
    masks = F.sequence(F.lit(0), F.expr("shiftleft(1, size(words)) - 1"))
    selected_words = (
        F.when(F.getbit("mask", F.lit(i)) == 1, F.get("words", i))
        for i in range(MAX_SUBSET_WORDS)
    )
    return (
        names.withColumn("mask", F.explode(masks))
        .withColumn("shared", F.bit_count("mask") + given)
        .filter((F.col("shared") > 0) & (F.col("shared") / F.col("size") >= threshold))
        .withColumn("subset", F.concat_ws(" ", *selected_words))
    )


def _uncommon_words(foods: DataFrame) -> Column:
    """Return an expression for `words` minus the `COMMON_KEYS` most frequent, to avoid hot keys.

    Duplicate rows are counted, so the words of a heavily duplicated row are also treated as common.
    """
    top_words = (
        foods.select(
            UNIT_COLUMN, F.explode(words(F.col("nome_alimento"))).alias("word")
        )
        .groupBy(F.xxhash64(UNIT_COLUMN, "word"))
        .count()
        .filter(F.col("count") > MAX_RARE_NAMES)
        .orderBy(F.desc("count"))
        .limit(COMMON_KEYS)
    )
    # Build a single SQL string, since each literal column would need a separate JVM call.
    hashes = ", ".join(f"{value}L" for value, _ in top_words.collect()) or "0L"
    return F.expr(f"filter(words, w -> xxhash64({UNIT_COLUMN}, w) NOT IN ({hashes}))")


def _matches_by_common_subset(
    names: DataFrame, uncommon_words: Column, count: int, threshold: float
) -> DataFrame:
    """Find candidates via subsets of common words only. These keys can be arbitrarily skewed."""
    subsets = _explode_word_subsets(
        names.withColumn("words", F.array_except("words", uncommon_words)), threshold
    )
    join_keys = [UNIT_COLUMN, "subset"]
    top_known = first_per_group(
        _select_known(subsets, "subset"),
        join_keys,
        count,
        "known_size",
        *_tie_breakers(),
    )
    return join_hot_keys(
        _select_pending(subsets, "subset", "shared"), top_known, join_keys
    ).select(
        "nome_alimento",
        *KNOWN_FOOD_COLUMNS,
        _jaccard(F.col("shared")).alias("similaridade"),
    )


def _matches_by_uncommon_word(
    names: DataFrame, uncommon_words: Column, count: int, threshold: float, tasks: int
) -> DataFrame:
    """Find candidates via subsets with an uncommon word, partitioned by the first such `word`.

    Pending and known foods are matched in a window, because a join would shuffle their subsets.
    Duplicate rows share a single rank.
    """
    is_in_prefix = (F.col("size") - F.col("at")) / F.col("size") >= threshold
    postings = (
        names.select("*", F.posexplode(uncommon_words).alias("at", "word"))
        .filter(is_in_prefix)
        .select(UNIT_COLUMN, "status", "caloria", "nome_alimento", "word")
        .repartition(tasks, UNIT_COLUMN, "word")
    )
    prefix_words = F.filter(uncommon_words, lambda token: token <= F.col("word"))
    subsets = (
        _tokenize_names(postings)
        .withColumn("words", F.array_except("words", prefix_words))
        .transform(_explode_word_subsets, threshold, given=1)
        .withColumn("is_pending", F.col("status") == PENDING)
        .withColumn("revisado", F.col("status") == REVIEWED)
    )
    subset_window = Window.partitionBy("word", UNIT_COLUMN, "subset")
    order_by = "is_pending", "size", F.desc("revisado"), "nome_alimento", "caloria"
    is_top_known = ~F.col("is_pending") & (F.col("place") <= count)
    candidate = F.when(
        is_top_known, F.struct("nome_alimento", "revisado", "caloria", "size")
    )
    return (
        subsets.withColumn(
            "place", F.dense_rank().over(subset_window.orderBy(*order_by))
        )
        .withColumn("holders", F.collect_set(candidate).over(subset_window))
        .filter("is_pending")
        .select(
            "nome_alimento",
            "size",
            "shared",
            F.inline("holders").alias(*KNOWN_FOOD_COLUMNS, "known_size"),
        )
        .select(
            "nome_alimento",
            *KNOWN_FOOD_COLUMNS,
            _jaccard(F.col("shared")).alias("similaridade"),
        )
    )


def _sort_words_by_rarity(names: DataFrame, count: int) -> DataFrame:
    """Sort each name's words rarest first, and set `offer` if it may match on common words alone.

    The flag is set for pending foods and for the top `count` known foods with the same common words.
    Other known foods can only outrank those by sharing a rare word, and are found via that word.
    """
    postings = names.select("id", UNIT_COLUMN, F.explode("words").alias("word"))
    common_word = F.when(F.col("count") > MAX_RARE_NAMES, F.col("word"))
    annotated_names = stage(
        join_hot_keys(
            postings,
            postings.groupBy(UNIT_COLUMN, "word").count(),
            [UNIT_COLUMN, "word"],
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "by_rarity"
            ),
            F.sort_array(F.collect_list(common_word)).alias("common_words"),
        )
        .join(names.drop("words"), "id")
    )
    known = annotated_names.filter(F.col("status") != PENDING)
    order_by = "size", F.col("status") != REVIEWED, "nome_alimento"
    top_known = first_per_group(
        known, [UNIT_COLUMN, "common_words"], count, *order_by
    ).select("id", "posicao")
    can_match_common = (F.col("status") == PENDING) | F.col("posicao").isNotNull()
    return stage(
        annotated_names.join(top_known, "id", "left").withColumn(
            "offer", can_match_common
        )
    )


def _generate_blocking_keys(
    names: DataFrame, threshold: float, min_size: int, max_size: float, width: int
) -> DataFrame:
    """Generate blocking keys for pairs whose longer name has `min_size` to `max_size` words: one per
    set of `width` words that could be the pair's rarest shared words. `most_shared` bounds the overlap.
    """
    size, position = F.col("size"), F.col("at")
    min_other_size = F.when(size < min_size, min_size).otherwise(size * threshold)
    max_unmatched = size - F.ceil(
        threshold / (1 + threshold) * (size + min_other_size) - 1e-9
    ).cast("int")
    blocks = names.filter((size <= max_size) & (max_unmatched >= 0))
    blocks = blocks.withColumns(
        {"at": F.lit(-1), "block": F.xxhash64(UNIT_COLUMN, F.lit(min_size))}
    )
    for word_index in range(width):
        blocks = blocks.withColumn(
            "at", F.explode(F.sequence(position + 1, max_unmatched + word_index))
        )
        blocks = blocks.withColumn(
            "block", F.xxhash64("block", F.get("by_rarity", position))
        )
        if not word_index:
            blocks = blocks.filter(
                F.col("offer") | (position < size - F.size("common_words"))
            )
    # Pair long pending names with all known names, and shorter pending names only with long ones.
    is_pending = F.col("status") == PENDING
    sides = F.when(size >= min_size, F.array(is_pending, F.lit(True))).otherwise(
        F.array(~is_pending)
    )
    return blocks.withColumn(
        "pending_is_long", F.explode(F.array_distinct(sides))
    ).select(
        "id",
        "size",
        is_pending.alias("is_pending"),
        F.xxhash64("block", "pending_is_long").alias("block"),
        (size - position - 1 + width).alias("most_shared"),
    )


def long_name_candidates(names: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return distinct (`id`, `known_id`) pairs covering all top matches that involve a long name."""
    annotated_names = _sort_words_by_rarity(names, count)
    max_width = math.ceil(threshold * MAX_SUBSET_WORDS)
    bands = (
        _generate_blocking_keys(
            annotated_names,
            threshold,
            prev_max_size + 1,
            max_size,
            min(width, max_width),
        )
        for prev_max_size, (max_size, width) in zip(
            (MAX_SUBSET_WORDS, *BLOCKING_WORDS), BLOCKING_WORDS.items()
        )
    )
    blocks = reduce(DataFrame.union, bands)
    known = blocks.filter(~F.col("is_pending")).select(
        "block",
        *(F.col(name).alias(f"known_{name}") for name in ("id", "size", "most_shared")),
    )
    return (
        blocks.filter("is_pending")
        .join(known, "block")
        .filter(_jaccard(F.least("most_shared", "known_most_shared")) >= threshold)
        .select("id", "known_id")
        .distinct()
    )


def _matches_by_rare_words(names: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return each pending food's top candidates where either name is long, with exact scores."""
    can_match_long = F.col("size") / (MAX_SUBSET_WORDS + 1) >= threshold
    names = stage(
        names.filter(can_match_long).withColumn("id", F.monotonically_increasing_id())
    )
    known = _select_known(
        names, F.col("id").alias("known_id"), F.col("words").alias("known_words")
    )
    overlap = F.size(F.array_intersect("words", "known_words"))
    return (
        long_name_candidates(names, count, threshold)
        .join(_select_pending(names, "id", "words"), "id")
        .join(known, ["known_id", UNIT_COLUMN])
        .select(
            "id",
            "nome_alimento",
            *KNOWN_FOOD_COLUMNS,
            _jaccard(overlap).alias("similaridade"),
        )
        .filter(F.col("similaridade") >= threshold)
        .transform(
            first_per_group, ["id"], count, F.desc("similaridade"), *_tie_breakers()
        )
        .drop("id", "posicao")
    )


def retrieve_similar_foods(
    foods: DataFrame, count: int = 3, threshold: float = 0.5
) -> DataFrame:
    """Return the top `count` same-unit known foods per pending food, preferring reviewed on ties."""
    comparable = _filter_comparable_foods(foods)
    is_short = F.col("size") <= MAX_SUBSET_WORDS
    names = _tokenize_names(
        deduplicate_foods_by_name(comparable, UNIT_COLUMN, "status", "caloria")
    )
    with_duplicates = _tokenize_names(comparable)
    uncommon_words = _uncommon_words(comparable)
    subset_count, long_name_count = with_duplicates.agg(
        F.zeroifnull(F.sum(F.when(is_short, F.pow(2, "size")))), F.count_if(~is_short)
    ).first()
    cores = foods.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(subset_count / SUBSETS_PER_TASK))
    # A subset's score may underestimate the similarity, but top matches always get their exact score.
    matches = _matches_by_common_subset(
        names.filter(is_short), uncommon_words, count, threshold
    )
    matches = matches.unionByName(
        _matches_by_uncommon_word(
            with_duplicates.filter(is_short), uncommon_words, count, threshold, tasks
        )
    )
    if long_name_count:
        matches = matches.unionByName(_matches_by_rare_words(names, count, threshold))
    order_by = [F.desc("similaridade"), *_tie_breakers()]
    # A name has at most `count` matches per subset, so partitioning by name creates no hot keys.
    return (
        matches.filter(F.col("similaridade") >= threshold)
        .repartition("nome_alimento")
        .transform(
            first_per_group,
            ["nome_alimento", *KNOWN_FOOD_COLUMNS],
            1,
            F.desc("similaridade"),
        )
        .transform(first_per_group, ["nome_alimento"], count, *order_by)
        .select("nome_alimento", "posicao", "nome_similar", "similaridade", "caloria")
    )


def with_similar_foods(pending: DataFrame, foods: DataFrame) -> DataFrame:
    """Add `similares` to pending foods: the most similar known foods and their nutrition data."""
    value_columns = ["categoria_alimento", "quantidade_referencia", *NUTRIENTS]
    known = deduplicate_foods_by_name(foods, *value_columns).withColumnRenamed(
        "nome_alimento", "nome_similar"
    )
    match_struct = F.struct("posicao", "nome_similar", "similaridade", *value_columns)
    matches_by_food = (
        retrieve_similar_foods(foods)
        .drop("caloria")
        .join(known, "nome_similar")
        .groupBy("nome_alimento")
        .agg(F.sort_array(F.collect_list(match_struct)).alias("similares"))
    )
    return pending.join(matches_by_food, "nome_alimento", "left").select(
        *pending.columns, "similares"
    )
