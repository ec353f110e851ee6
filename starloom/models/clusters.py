"""K-means clustering of risk factors into lifestyle profiles, as an alternative to fixed bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from starloom.models.fitting import Scaler
from starloom.operators.joins import all_not_null
from starloom.schemas import FACTOR_COLUMNS, HEALTH_STATS
from starloom.sources.inputs import read_table
from starloom.storage import ScratchSpace

# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.002
MAX_STARTS = 10


def cluster_rows(
    distinct_df: DataFrame,
    columns: Sequence[str],
    num_clusters: int,
    seed: int,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised columns.

    Retries with a new seed if a run leaves a cluster empty or does not converge within ``max_iterations``.
    """
    scaler = Scaler.fit(distinct_df, {column: column for column in columns})
    if scaler.row_count < 2:
        return distinct_df.withColumn("cluster", lit(0))
    features_df = scaler.apply(distinct_df).withColumn(
        "features", array_to_vector(array(*scaler.scores))
    )
    for attempt in range(MAX_STARTS):
        k_means = KMeans(
            k=num_clusters,
            predictionCol="cluster",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=max_iterations,
        )
        model = (
            k_means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if model.summary.numIter < max_iterations and non_empty_count == min(
            num_clusters, scaler.row_count
        ):
            return model.transform(features_df).select(*distinct_df.columns, "cluster")
    raise RuntimeError(
        f"Each of {MAX_STARTS} starts left a cluster empty or did not settle"
    )


def risk_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the distinct, non-null combinations of the six risk factors into ``profiles`` groups."""
    factors = (
        read_table(spark, data_dir, HEALTH_STATS)
        .select(*FACTOR_COLUMNS)
        .filter(all_not_null(FACTOR_COLUMNS))
    )
    return cluster_rows(
        ScratchSpace(spark).keep(factors.distinct()), FACTOR_COLUMNS, profiles, seed
    )
