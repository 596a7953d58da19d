"""Predict daily satisfaction from reflection text and task completion.

Words are target-encoded through a join, so the vocabulary size is unbounded. A ridge regression
then combines each note's word features with its task features.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.operators.labels import (
    SATISFACTION,
    filter_valid_dates,
    parse_satisfaction_score,
)
from notelake.operators.skew import join_hot_keys
from notelake.schemas import NOTE_KEY
from notelake.scratch import stage

# Matches a word, or a single symbol such as an emoji.
TOKEN_PATTERN = r"\p{L}+|\p{So}"
# A word's effect is shrunk by half when its squared z-score equals this value.
SHRINKAGE_STRENGTH = 16.0
RIDGE_PENALTY = 0.01
WORD_FEATURES = ["effect_sum", "effect_mean", "best_effect", "worst_effect"]
TASK_FEATURES = ["share_done", "share_open", "log_done", "log_open"]


def _build_examples(
    reflections: DataFrame, tasks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per dated note with its tokens, task features and score (null if missing)."""
    done_count = F.count_if("foi_feito")
    open_count = F.count_if(~F.col("foi_feito"))
    task_features = (
        tasks.select(*NOTE_KEY, "ordem", "foi_feito")
        .distinct()
        .groupBy(*NOTE_KEY)
        .agg(
            (done_count / F.count("*")).alias("share_done"),
            (open_count / F.count("*")).alias("share_open"),
            F.log1p(done_count).alias("log_done"),
            F.log1p(open_count).alias("log_open"),
        )
    )
    scores = (
        labels.filter(F.col("tipo") == SATISFACTION)
        .groupBy(*NOTE_KEY)
        .agg(F.max(parse_satisfaction_score(F.col("valor"))).alias("satisfacao"))
    )
    tokens = F.regexp_extract_all(
        F.coalesce("descricao", F.lit("")), F.lit(TOKEN_PATTERN), 0
    )
    return (
        filter_valid_dates(reflections)
        .dropDuplicates(NOTE_KEY)
        .join(task_features, NOTE_KEY, "left")
        .join(scores, NOTE_KEY, "left")
        .fillna(0.0, TASK_FEATURES)
        .select(*NOTE_KEY, "data", "satisfacao", tokens.alias("tokens"), *TASK_FEATURES)
    )


def _with_word_features(examples: DataFrame, mean: float, variance: float) -> DataFrame:
    """Add word features using leave-one-out target encoding.

    A word's effect is the mean residual of the other notes containing it, shrunk towards zero.
    """
    residual, effect = F.col("own"), F.col("effect")
    word = F.explode(F.array_distinct("tokens")).alias("word")
    note_words = examples.select(*NOTE_KEY, (F.col("known") - mean).alias("own"), word)
    word_stats = note_words.groupBy("word").agg(
        F.count(residual).alias("notes"), F.sum(residual).alias("total")
    )
    loo_count = F.col("notes") - residual.isNotNull().cast("int")
    loo_sum = F.col("total") - F.zeroifnull(residual)
    shrinkage_factor = F.try_divide(
        loo_sum**2, loo_sum**2 + SHRINKAGE_STRENGTH * variance * loo_count
    )
    features = (
        join_hot_keys(note_words, word_stats, ["word"])
        .withColumn("effect", shrinkage_factor * F.try_divide(loo_sum, loo_count))
        .groupBy(*NOTE_KEY)
        .agg(
            F.sum(effect),
            F.try_divide(F.sum(effect**3), F.sum(effect**2)),
            F.max(effect),
            F.min(effect),
        )
        .toDF(*NOTE_KEY, *WORD_FEATURES)
    )
    return (
        examples.drop("tokens")
        .join(features, NOTE_KEY, "left")
        .fillna(0.0, WORD_FEATURES)
    )


def predict_satisfaction(
    reflections: DataFrame, tasks: DataFrame, labels: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict scores for notes on or after `cutoff_date`, training only on earlier notes."""
    should_predict = F.col("data") >= cutoff_date.isoformat()
    training_label = F.when(~should_predict, F.col("satisfacao"))
    examples = stage(
        _build_examples(reflections, tasks, labels).withColumn("known", training_label)
    )
    mean, variance = examples.agg(F.avg("known"), F.var_pop("known")).first()
    prediction = F.lit(None).cast("double")
    if mean is not None:
        examples = stage(_with_word_features(examples, mean, variance))
        stages = [
            VectorAssembler(
                inputCols=[*WORD_FEATURES, *TASK_FEATURES], outputCol="features"
            ),
            LinearRegression(labelCol="known", regParam=RIDGE_PENALTY),
        ]
        examples = (
            Pipeline(stages=stages)
            .fit(examples.dropna(subset="known"))
            .transform(examples)
        )
        prediction = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
    inference_examples = examples.filter(should_predict)
    return inference_examples.select(
        *NOTE_KEY, "satisfacao", prediction.alias("satisfacao_prevista")
    )
