"""Cluster hospitals into peer groups by patient age distribution."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.labels import age_group
from wardbook.models.learning import warn_if_not_converged
from wardbook.operators.concurrency import run_concurrently
from wardbook.operators.pinning import pin
from wardbook.vocabulary import AGE_GROUPS

SHARE_COLUMNS = (
    "share_0_17",
    "share_18_29",
    "share_30_44",
    "share_45_64",
    "share_65_up",
)


def group_peer_facilities(
    stays: DataFrame, num_groups: int = 5, min_stays: int = 20, num_runs: int = 4
) -> DataFrame:
    """Return each hospital's age group shares and `peer_group`, where group 1 is the youngest.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    age_shares = [
        (F.count_if(F.col("age_group") == label) / F.count("*")).alias(name)
        for name, (label, _) in zip(SHARE_COLUMNS, AGE_GROUPS, strict=True)
    ]
    profiles = pin(
        stays.dropna(subset=["facility_id", "age"])
        .withColumn("age_group", age_group("age"))
        .groupBy("facility_id")
        .agg(F.count("*").alias("stays"), *age_shares)
        .filter(F.col("stays") >= min_stays)
    )
    if profiles.count < 2 or num_groups < 2:
        return profiles.rows.withColumn("peer_group", F.lit(1))
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    features_df = assembler.transform(profiles.rows)
    fit_actions = {
        seed: partial(
            KMeans(k=num_groups, seed=seed, maxIter=100, tol=1e-4).fit, features_df
        )
        for seed in range(num_runs)
    }
    models = run_concurrently(stays.sparkSession, fit_actions).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(
        "k-means", best_model.summary.numIter, best_model.getMaxIter()
    )
    mean_age_band = np.array(best_model.clusterCenters()) @ np.arange(
        len(SHARE_COLUMNS)
    )
    cluster_ranks = F.lit((mean_age_band.argsort().argsort() + 1).tolist())
    return best_model.transform(features_df).select(
        *profiles.rows.columns, F.get(cluster_ranks, "prediction").alias("peer_group")
    )
