"""Cluster owners into diet profiles by each macronutrient's share of their energy intake."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.concurrency import run_concurrently
from notelake.schemas import NUTRIENTS
from notelake.scratch import stage

# The Atwater factors, in kcal per gram.
ENERGY_PER_GRAM = {"proteina": 4, "gordura": 9, "carboidrato": 4}
SHARE_COLUMNS = [f"parte_{nutrient}" for nutrient in ENERGY_PER_GRAM]


def compute_energy_shares(diet: DataFrame, min_items: int = 20) -> DataFrame:
    """Compute each macronutrient's share of energy intake for owners with enough complete items."""
    energy_totals = [
        F.sum(F.col(name) * kcal) for name, kcal in ENERGY_PER_GRAM.items()
    ]
    return (
        diet.filter(F.col("caloria") > 0)
        .dropna(subset=NUTRIENTS)
        .groupBy("owner_id")
        .agg(
            ((F.count("*") >= min_items) & (sum(energy_totals) > 0)).alias("enough"),
            *(
                F.try_divide(e, sum(energy_totals)).alias(name)
                for e, name in zip(energy_totals, SHARE_COLUMNS)
            ),
        )
        .filter("enough")
        .drop("enough")
    )


def diet_profiles(
    diet: DataFrame, num_clusters: int = 4, num_inits: int = 4
) -> DataFrame:
    """Return each owner's energy shares and k-means cluster, `perfil`.

    k-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    shares = stage(compute_energy_shares(diet))
    if shares.isEmpty():
        return shares.withColumn("perfil", F.lit(None).cast("long"))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(shares)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = partial(KMeans, k=num_clusters, maxIter=50, solver="row")
    fit_actions = (
        partial(kmeans(seed=seed).fit, features_df) for seed in range(num_inits)
    )
    best_model = min(
        run_concurrently(diet.sparkSession, *fit_actions),
        key=lambda model: model.summary.trainingCost,
    )
    cluster = F.col("prediction").cast("long").alias("perfil")
    return best_model.transform(features_df).select(*shares.columns, cluster)
