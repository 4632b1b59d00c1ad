"""Models fitted to the stored tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.models import (
    betas,
    clusters,
    corrections,
    factors,
    moves,
    peers,
    products,
    twins,
)
from pricelake.queries.workspace import AS_OF
from pricelake.sources.tables import Tables


def fit_benchmark_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a market model for each security against the benchmark index."""
    tables = Tables(spark, folder)
    return betas.fit_benchmark_betas(tables.prices, tables.master)


def peer_correlations(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the correlation matrix of daily returns within each subgroup."""
    tables = Tables(spark, folder)
    return peers.peer_correlations(tables.prices, tables.log, as_of.date())


def approx_twin_series(spark: SparkSession, folder: str) -> DataFrame:
    """Match each security to one with nearly identical returns, as a likely duplicate or proxy."""
    return twins.find_similar_series(Tables(spark, folder).prices)


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in daily returns."""
    return factors.compute_return_factors(Tables(spark, folder).prices)


def cluster_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Group securities into five clusters that separate stable, volatile and rarely updated ones."""
    return clusters.cluster_securities(Tables(spark, folder).prices)


def classify_products(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each instrument's product type, to fill missing log entries and flag wrong ones."""
    predictions, _ = products.classify_products(Tables(spark, folder), as_of.date())
    return predictions


def predict_price_corrections(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 12)
) -> DataFrame:
    """Predict the risk that each price written on or after ``cutoff`` will need a correction."""
    risks, _ = corrections.predict_corrections(
        Tables(spark, folder).observations, cutoff
    )
    return risks


def forecast_price_moves(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Return the forecast and actual magnitude of each daily price move on or after ``cutoff``."""
    forecasts, _ = moves.forecast_price_moves(Tables(spark, folder).prices, cutoff)
    return forecasts
