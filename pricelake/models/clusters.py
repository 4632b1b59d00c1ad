"""Cluster securities by price behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from pricelake.analytics.daily import MIN_RETURNS, plausible_returns
from pricelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ["mean_return", "volatility", "flat_share"]


def cluster_securities(
    prices: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Run k-means on securities' standardised mean return, volatility and share of flat days."""
    daily_return = col("daily_return")
    features = materialize(
        plausible_returns(prices)
        .groupBy("security_id")
        .agg(
            avg(daily_return).alias("mean_return"),
            stddev_samp(daily_return).alias("volatility"),
            avg((daily_return == 0).cast("double")).alias("flat_share"),
            count("*").alias("returns"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    )
    model = estimator.fit(scaled)
    logger.info(
        "k-means ended with a squared distance of %.1f", model.summary.trainingCost
    )
    return model.transform(scaled).select(*features.columns, "cluster_id")
