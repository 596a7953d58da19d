"""Predict food categories and nutrients from names, training on foods that have an estimate.

Each term in a name votes for the typical value among foods with that term, weighted by how well
those foods agree: 'frango' is informative, a brand name is not. The model is a table of terms that
is joined and never collected to the driver, so its vocabulary and categories need no size limit.

Reviewed foods are scored but excluded from training, so their reviews serve as a holdout set.
"""

from pyspark.sql import Column, DataFrame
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
from notelake.operators.skew import join_hot_keys
from notelake.schemas import NUTRIENTS

# Small samples can agree by chance, so each term is smoothed with this many disagreeing foods.
# Names begin with the food type, so first words are more reliable and need less smoothing.
VOTE_PSEUDOCOUNT = 2.0
FIRST_WORD_PSEUDOCOUNT = 0.5


def _extract_terms(foods: DataFrame, *columns: str, across_units: bool) -> DataFrame:
    """Return one row per food and `term`: its unit, plus unit-prefixed unigrams and bigrams.

    Bigrams distinguish 'pao de queijo' from 'queijo'. The first word is paired with an empty token.
    All foods share the empty term, so each gets at least one vote.
    """

    def make_bigram(word: Column, index: Column) -> Column:
        return F.concat(
            F.coalesce(F.get("words", index - 1), F.lit("")), F.lit(" "), word
        )

    ngrams = F.array_distinct(
        F.concat(F.array(F.lit("")), "words", F.transform("words", make_bigram))
    )
    ngram = F.col("phrase")
    unit_term = F.concat(F.lit("["), F.col(UNIT_COLUMN), F.lit("] "), ngram)
    cross_unit_term = ngram if across_units else F.when(ngram == "", ngram)
    pseudocount = F.when(ngram.startswith(" "), FIRST_WORD_PSEUDOCOUNT).otherwise(
        VOTE_PSEUDOCOUNT
    )
    return (
        deduplicate_foods_by_name(foods, UNIT_COLUMN, *columns)
        .withColumn("words", words(F.col("nome_alimento")))
        .withColumn("phrase", F.explode(ngrams))
        .withColumn("term", F.explode(F.array(unit_term, cross_unit_term)))
        .filter(F.col("term").isNotNull())
        .select("nome_alimento", *columns, "term", pseudocount.alias("dissenters"))
    )


def _filter_training_foods(foods: DataFrame, *target_columns: str) -> DataFrame:
    return foods.filter(F.col("status") == ESTIMATED).dropna(subset=target_columns)


def _filter_foods_to_predict(foods: DataFrame) -> DataFrame:
    return foods.filter(F.col("status").isin(PENDING, REVIEWED))


def _compute_category_votes(terms: DataFrame) -> DataFrame:
    """Return each term's most frequent category. A few wrong labels only reduce the vote weight."""
    agreement = F.max("count") / (F.sum("count") + F.max("dissenters"))
    top_category = F.min(F.struct(-F.col("count"), "categoria_alimento"))[
        "categoria_alimento"
    ]
    return (
        terms.groupBy("term", "dissenters", "categoria_alimento")
        .count()
        .groupBy("term")
        .agg(
            top_category.alias("categoria_prevista"),
            (F.pow(1 - agreement, -2) - 1).alias("trust"),
        )
    )


def predict_food_category(foods: DataFrame) -> DataFrame:
    """Predict a category for every pending or reviewed food."""
    training_terms = _extract_terms(
        _filter_training_foods(foods, "categoria_alimento"),
        "categoria_alimento",
        across_units=True,
    )
    return (
        _extract_terms(_filter_foods_to_predict(foods), "status", across_units=True)
        .transform(
            join_hot_keys, _compute_category_votes(training_terms), ["term"], "left"
        )
        .groupBy("nome_alimento", "status", "categoria_prevista")
        .agg(F.round(F.sum("trust"), 6).alias("trust"))
        .transform(
            first_per_group, ["nome_alimento"], 1, F.desc("trust"), "categoria_prevista"
        )
        .select("nome_alimento", "status", "categoria_prevista")
    )


def _compute_nutrient_votes(terms: DataFrame) -> DataFrame:
    """Compute the median amount per unit and a confidence score for each term and nutrient."""

    def compute_vote(nutrient: str) -> Column:
        density = F.col(nutrient) / F.col("quantidade_referencia")
        quantiles = F.percentile_approx(density, [0.15, 0.5, 0.85], 200)
        low, median, high = (quantiles[i] for i in range(3))
        dispersion = F.zeroifnull(F.try_divide(high - low, F.abs(high) + F.abs(low)))
        uncertainty = dispersion + F.max("dissenters") / F.count("*")
        return F.struct((-uncertainty).alias("trust"), median.alias("typical")).alias(
            nutrient
        )

    return terms.groupBy("term").agg(*map(compute_vote, NUTRIENTS))


def predict_food_nutrients(foods: DataFrame) -> DataFrame:
    """Predict nutrients for pending or reviewed foods with a unit and positive reference quantity."""
    quantity_col = "quantidade_referencia"
    scalable_foods = foods.filter(
        F.col(UNIT_COLUMN).isNotNull() & (F.col(quantity_col) > 0)
    )
    training_terms = _extract_terms(
        _filter_training_foods(scalable_foods, *NUTRIENTS),
        quantity_col,
        *NUTRIENTS,
        across_units=False
    )

    def predict_amount(nutrient: str) -> Column:
        # Use only the most confident vote. An outlier would skew a mean even with a low weight.
        density = F.max(nutrient)["typical"]
        amount = F.floor(density * F.col(quantity_col) + 0.5)
        if nutrient != "caloria":
            amount = F.when(amount < 0, 0).otherwise(amount)
        return amount.alias(nutrient)

    return (
        _extract_terms(
            _filter_foods_to_predict(scalable_foods),
            "status",
            quantity_col,
            across_units=False,
        )
        .transform(
            join_hot_keys, _compute_nutrient_votes(training_terms), ["term"], "left"
        )
        .groupBy("nome_alimento", "status", quantity_col)
        .agg(*map(predict_amount, NUTRIENTS))
        .drop(quantity_col)
    )
