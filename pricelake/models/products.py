"""Classify each instrument's product type from its name, prices and distributions."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    max_by,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    trim,
)

from pricelake.analytics.daily import plausible_returns
from pricelake.functions.text import upper_code
from pricelake.operators.joins import lookup
from pricelake.operators.parameters import get_current_values
from pricelake.schemas import Parameter
from pricelake.sources.scratch import materialize
from pricelake.sources.tables import Tables

logger = logging.getLogger(__name__)

_SMOOTHING = 0.1
_SHARED_FEATURE = "instrument"


def classify_products(tables: Tables, as_of: date) -> tuple[DataFrame, float | None]:
    """Return each instrument's known and predicted product, and the accuracy on labelled rows.

    The model is naive Bayes over features such as name tokens. Because it is count-based, an
    instrument's own label can be subtracted at scoring time to give exact leave-one-out
    predictions. A prediction that differs from the known product is a reason to check the
    parameter log.
    """
    labels = get_current_values(tables.log, as_of, known_product=Parameter.PRODUCT)
    instruments = tables.master.select("security_id").join(
        labels, "security_id", "left"
    )
    features = materialize(instruments.join(_extract_features(tables), "security_id"))
    predictions = materialize(
        instruments.join(_predict_leave_one_out(features), "security_id", "left")
    )

    is_correct = (
        col("known_product").eqNullSafe(col("predicted_product")).cast("double")
    )
    accuracy = (
        predictions.dropna(subset="known_product").agg(avg(is_correct)).first()[0]
    )
    logger.info("accuracy on held-out products: %s", accuracy)
    return predictions, accuracy


def _predict_leave_one_out(instruments: DataFrame) -> DataFrame:
    """Predict each instrument's most probable product from counts that exclude that instrument.

    Only observed feature-product pairs are joined; unseen features contribute one term per product.
    A feature shared by all instruments supplies the prior and makes every product a candidate.
    """
    features = instruments.withColumns(
        {"size": size("traits"), "trait": explode("traits")}
    )
    counts = (
        features.dropna(subset="known_product")
        .groupBy("trait", col("known_product").alias("product"))
        .agg(count("*").alias("seen"))
    )
    vocabulary = features.groupBy("trait").count().filter(col("count") > 1)
    totals = (
        counts.groupBy("product")
        .agg(F.sum("seen").alias("total"))
        .withColumn("vocabulary", vocabulary.agg(count("*")).scalar())
    )

    self_count = col("known_product").eqNullSafe(col("product")).cast("int")
    adjusted_count = col("seen") - self_count
    num_features = col("size")
    unseen_log_prob = -log(
        (col("total") - self_count * num_features) / _SMOOTHING + col("vocabulary")
    )
    scores = (
        lookup(features, lookup(counts, totals, "product", "inner"), "trait", "inner")
        .filter(adjusted_count > 0)
        .groupBy("security_id", "product")
        .agg(
            log(F.max(adjusted_count)).alias("prior"),
            (
                F.sum(log1p(adjusted_count / _SMOOTHING))
                + F.max(num_features * unseen_log_prob)
            ).alias("evidence"),
            F.max(num_features).alias("size"),
        )
    )
    # Features are correlated, so assuming independence overstates the evidence; dampen the score.
    score = (col("prior") + col("evidence")) / sqrt("size")
    max_score = F.max(score).over(Window.partitionBy("security_id"))
    return (
        scores.withColumn("odds", exp(score - max_score))
        .groupBy("security_id")
        .agg(
            F.max(struct("odds", "product"))["product"].alias("predicted_product"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def _extract_features(tables: Tables) -> DataFrame:
    """Collect each security's distinct categorical features into the string array ``traits``."""

    def format_feature(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("")))

    tokens = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"(\p{L}+|[^\s\d])")
    )
    master_features = tables.master.select(
        "security_id",
        concat(
            array(
                lit(_SHARED_FEATURE),
                format_feature("currency", upper_code(trim("currency"))),
            ),
            transform(tokens, lambda token: format_feature("word", token)),
        ).alias("named"),
    )
    price_features = tables.prices.groupBy("security_id").agg(
        array(
            format_feature("source", max_by("source", "value_date")),
            format_feature("level", floor(avg(log2("price_lc")))),
        ).alias("priced")
    )
    abs_return = F.abs("daily_return")
    return_features = (
        plausible_returns(tables.prices)
        .groupBy("security_id")
        .agg(
            array(format_feature("move", floor(2 * log2(avg(abs_return))))).alias(
                "moving"
            )
        )
    )
    distribution_features = tables.distributions.groupBy("security_id").agg(
        array(
            format_feature("payout", F.max("distribution_type")),
            format_feature("payout", F.min("distribution_type")),
            format_feature("payouts", floor(log2(count("*")))),
        ).alias("paying")
    )
    joined = reduce(
        lambda left, right: left.join(right, "security_id", "left"),
        [master_features, price_features, return_features, distribution_features],
    )
    arrays = [coalesce(name, array(lit(f"not {name}"))) for name in joined.columns[1:]]
    return joined.select("security_id", array_distinct(concat(*arrays)).alias("traits"))
