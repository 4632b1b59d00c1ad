"""Predict which new prices will be corrected, based on historical corrections."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log2,
    max_by,
    to_date,
    try_divide,
    when,
)

from pricelake.functions.numbers import array_median, exceeds_tolerance, is_finite
from pricelake.functions.times import seconds_between
from pricelake.models.linear import linear_score, build_training_set
from pricelake.operators.joins import lookup
from pricelake.operators.ordered import MAX_REACH, GroupOrder
from pricelake.schemas import PRICE_KEY
from pricelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A price counts as corrected if its relative difference from its key's final price exceeds this.
TOLERANCE = 0.01

_FEATURES = [
    "off_median",
    "off_nearest",
    "lateness",
    "late_and_off",
    "is_rewrite",
    "is_first",
]


def predict_corrections(
    observations: DataFrame, cutoff: date
) -> tuple[DataFrame, float | None]:
    """Predict the ``risk`` of a later correction for each price written on or after ``cutoff``.

    A logistic regression is trained on the runs before ``cutoff``, labelled only with corrections
    known by then. Features use only the row itself and its security's earlier writes. Also returns
    the held-out ROC AUC, or None unless both classes occur in the held-out set.
    """
    writes = observations.filter(is_finite("price_lc")).select(
        "seq",
        *PRICE_KEY,
        "price_lc",
        "run_ts",
        (to_date("run_ts") < cutoff).alias("is_past")
    )
    labelled = materialize(
        _with_labels(_with_features(writes), writes).select(
            "seq", "security_id", "was_corrected", "is_past", *_FEATURES
        )
    )
    # The features have low cardinality, so train on count-weighted groups instead of every row.
    counts = materialize(
        labelled.groupBy("is_past", "was_corrected", *_FEATURES).count()
    )
    split_labels = {
        tuple(row)
        for row in counts.select("is_past", "was_corrected").distinct().collect()
    }
    examples = build_training_set(counts, _FEATURES, "was_corrected")

    if {(True, True), (True, False)} <= split_labels:
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        )
        risk = 1 / (
            1 + exp(-linear_score(estimator.fit(examples.filter("is_past")), _FEATURES))
        )
    else:
        risk = lit(float((True, True) in split_labels))

    auc = None
    if {(False, True), (False, False)} <= split_labels:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", weightCol="count"
        )
        auc = evaluator.evaluate(
            examples.filter(~col("is_past")).withColumn("risk", risk)
        )
    logger.info("held-out area under the ROC curve: %s", auc)
    held_out = labelled.filter(~col("is_past"))
    return (
        held_out.select("seq", "security_id", "was_corrected", risk.alias("risk")),
        auc,
    )


def _with_features(writes: DataFrame) -> DataFrame:
    price = col("price_lc")

    def get_recent_prices(window: WindowSpec) -> Column:
        return array(
            *(lag(price, offset).over(window) for offset in range(1, MAX_REACH + 1))
        )

    def relative_diff(other: Column) -> Column:
        return try_divide(F.abs(price - other), greatest(F.abs(price), F.abs(other)))

    def to_log_bucket(value: Column, unit: float, max_bucket: int) -> Column:
        return least(floor(log2(1 + coalesce(value, lit(0.0)) / unit)), lit(max_bucket))

    lagged = GroupOrder.of(writes, ["security_id"], ["seq"]).neighbours(
        writes.distinct(),
        recent=get_recent_prices,
        previous_time=lag("value_date").over,
    )
    min_diff = least(*(relative_diff(col("recent")[i]) for i in range(MAX_REACH)))
    delay = F.abs(seconds_between(col("value_date"), col("run_ts")))
    return (
        lagged.withColumn("known", array_compact("recent"))
        .withColumns(
            {
                "off_median": to_log_bucket(
                    relative_diff(array_median(col("known"))), TOLERANCE / 2, 5
                ),
                "off_nearest": to_log_bucket(min_diff, TOLERANCE / 2, 5),
                "lateness": to_log_bucket(delay, 3600, 8),
                "is_rewrite": col("value_date")
                .eqNullSafe(col("previous_time"))
                .cast("int"),
                "is_first": isnull("previous_time").cast("int"),
            }
        )
        .withColumn("late_and_off", col("lateness") * col("off_median"))
    )


def _with_labels(df: DataFrame, writes: DataFrame) -> DataFrame:
    """Add the ``was_corrected`` label. Only keys with multiple distinct prices are joined."""
    final_prices = (
        writes.groupBy(*PRICE_KEY)
        .agg(
            max_by("price_lc", "seq").alias("final"),
            max_by("price_lc", when(col("is_past"), col("seq"))).alias("final_then"),
            (F.min("price_lc") < F.max("price_lc")).alias("is_revised"),
        )
        .filter("is_revised")
    )
    final_price = when(col("is_past"), col("final_then")).otherwise(col("final"))
    was_corrected = coalesce(
        exceeds_tolerance(col("price_lc"), final_price, TOLERANCE), lit(False)
    )
    return lookup(df, final_prices, PRICE_KEY).withColumn(
        "was_corrected", was_corrected
    )
