"""Adapters between plain feature columns and Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def build_training_set(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add the ``features`` vector and numeric ``label`` columns that estimators expect."""
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return assembled.withColumn("label", col(label_col).cast("double"))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the linear predictor as a column expression, so scoring needs no vector assembly."""
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return sum(terms, lit(model.intercept))
