"""Point-in-time currency conversion and valuation ratios."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, left, length, lit, when

from pricelake.analytics.daily import get_daily_closes
from pricelake.functions.times import gap_exceeds
from pricelake.operators.joins import as_of_join, size_aware_lookup
from pricelake.schemas import PRICE_KEY, Parameter
from pricelake.sources.scratch import materialize


def convert_prices(
    prices: DataFrame,
    master: DataFrame,
    currency: str = "CHF",
    max_age: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Convert each price that has a currency using the latest FX rate at or before its timestamp.

    For example, the ``EUR`` rate is the price of the instrument ``EUR/CHF``. The converted price is
    null if there is no rate within ``max_age``; cross rates are not derived.
    """
    suffix = f"/{currency}"
    fx_pairs = (
        master.filter(col("main_id").endswith(suffix))
        .groupBy(left("main_id", length("main_id") - len(suffix)).alias("currency"))
        .agg(F.max("security_id").alias("security_id"))
    )
    ticks = prices.filter(col("price_lc") > 0).select(
        *PRICE_KEY, col("price_lc").alias("rate")
    )
    fx_ticks = size_aware_lookup(
        ticks, fx_pairs, "security_id", "inner", salt_by="value_date"
    )
    fx_rates = materialize(fx_ticks.drop("security_id"))

    local_prices = prices.select(*PRICE_KEY, "currency", "price_lc")
    is_domestic = col("currency") == currency
    is_fresh = ~gap_exceeds(col("fx.value_date"), col("value_date"), max_age)
    foreign = as_of_join(
        local_prices.filter(~is_domestic), fx_rates, ["currency"], "value_date", "fx"
    ).select(
        *local_prices.columns,
        when(is_fresh, col("fx.value_date")).alias("fx_time"),
        when(is_fresh, col("fx.rate")).alias("fx_rate"),
    )
    domestic = local_prices.filter(is_domestic).withColumn("fx_rate", lit(1.0))
    return (
        foreign.unionByName(domestic, allowMissingColumns=True)
        .withColumn(f"price_{currency.lower()}", col("price_lc") * col("fx_rate"))
        .drop("price_lc")
    )


def compute_valuation_ratios(prices: DataFrame, metric_values: DataFrame) -> DataFrame:
    """Compute daily P/E and P/B ratios from the latest metrics in the price's currency.

    Conflicting values for a date resolve to the max. A ratio is null unless its metric is positive.
    """
    metrics = {"earnings": Parameter.EARNINGS, "book_value": Parameter.BOOK_VALUE}
    fundamentals = (
        metric_values.filter(col("parameter_id").isin(*metrics.values()))
        .dropna()
        .groupBy("security_id", "currency", col("value_date").alias("value_day"))
        .agg(
            *(
                F.max(when(col("parameter_id") == code, col("metric_value"))).alias(
                    name
                )
                for name, code in metrics.items()
            )
        )
    )
    ffill_window = Window.partitionBy("security_id", "currency").orderBy("value_day")

    def compute_ratio(metric: str) -> Column:
        return when(col(metric) > 0, col("close_price") / col(metric))

    return (
        get_daily_closes(prices)
        .dropna(subset="currency")
        .unionByName(fundamentals, allowMissingColumns=True)
        .withColumns(
            {name: last(name, ignorenulls=True).over(ffill_window) for name in metrics}
        )
        .filter(col("close_price").isNotNull() & coalesce(*metrics).isNotNull())
        .select(
            "security_id",
            "value_day",
            "close_price",
            *metrics,
            compute_ratio("earnings").alias("price_earnings"),
            compute_ratio("book_value").alias("price_book"),
        )
    )
