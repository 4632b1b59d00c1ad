"""Price securities from stored bars, using the tickers configured in the parameter log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from pricelake.functions.control import first_matching_reason
from pricelake.functions.numbers import is_finite
from pricelake.functions.text import currency_code, percent_decode
from pricelake.operators.bars import select_pricing_bars
from pricelake.operators.candidates import add_value_date
from pricelake.operators.joins import lookup, size_aware_lookup
from pricelake.operators.parameters import (
    get_current_values,
    is_live,
    filter_live_parameters,
    effective_entry,
)
from pricelake.schemas import Parameter, RejectReason

BAR_SOURCE = "bar_feed"


def resolve_tickers(
    log: DataFrame, master: DataFrame, day: date, source: str = BAR_SOURCE
) -> DataFrame:
    """Return the security ID, percent-encoded ticker and name for each source row valid on ``day``.

    Inactive securities are included. A newer row for another source does not supersede older rows.
    """
    configured_ids = filter_live_parameters(
        log, Parameter.DATA_SOURCE, day, source
    ).select("security_id")
    tickers = get_current_values(log, day, ticker=Parameter.TICKER)
    tickers_with_names = tickers.join(
        master.select("security_id", "name"), "security_id"
    )
    return lookup(configured_ids, tickers_with_names, "security_id", "inner")


def get_distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct ``run_ts`` values of stored bars or responses."""
    return df.select("run_ts").distinct()


def build_ticker_candidates(
    runs: DataFrame,
    log: DataFrame,
    master: DataFrame,
    bars: DataFrame,
    symbols: DataFrame,
    source: str = BAR_SOURCE,
    bar_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a price or reject reason for each run and each security configured on the run date.

    The price is the close of the symbol's pricing bar, timestamped with the run's minute even if
    the bar is days old. A missing currency is allowed, and ``GBp`` becomes ``GBP`` without
    rescaling. ``source_rows`` counts the valid log rows that assign the security to ``source``, and
    ``bar_columns`` are copied from the pricing bar.
    """
    dated_runs = runs.select("run_ts", to_date("run_ts").alias("run_day"))
    daily_symbols = _symbols_by_day(dated_runs, log, master, source)
    run_symbols = size_aware_lookup(
        daily_symbols, dated_runs, "run_day", "inner", salt_by="security_id"
    )
    joined = lookup(
        run_symbols,
        _with_currency(select_pricing_bars(bars), symbols),
        ["run_ts", "symbol"],
    )

    error = first_matching_reason(
        (isnull("bar_id"), RejectReason.NO_DATA),
        (isnull("close"), RejectReason.NO_PRICE),
        (~is_finite("close"), RejectReason.BAD_NUMBER),
    )
    quotes = joined.select(
        "run_ts",
        "security_id",
        "symbol",
        "source_rows",
        col("close").alias("price_lc"),
        when(error.isNull(), col("currency")).alias("currency"),
        lit(source).alias("source"),
        error.alias("error"),
        *bar_columns,
    )
    return add_value_date(quotes)


def find_missing_closes(
    configured_tickers: DataFrame,
    closes: DataFrame,
    symbols: DataFrame,
    prices: DataFrame,
    source: str = BAR_SOURCE,
) -> DataFrame:
    """Return a price for each configured security and day with a closing bar but no stored price.

    A stored null price counts as missing. Each row has its bar's timestamp and ``resolution``.
    """
    security_symbols = configured_tickers.select(
        "security_id", percent_decode(col("ticker")).alias("symbol")
    )
    available_closes = lookup(
        security_symbols.distinct(), _with_currency(closes, symbols), "symbol", "inner"
    )
    existing_keys = prices.filter(isnotnull("price_lc")).select(
        "security_id", to_date("value_date").alias("value_day")
    )
    return available_closes.join(
        existing_keys.distinct(), existing_keys.columns, "left_anti"
    ).select(
        "security_id",
        col("bar_ts").alias("value_date"),
        col("close").alias("price_lc"),
        "currency",
        lit(source).alias("source"),
        "resolution",
    )


def _with_currency(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    currencies = symbols.groupBy("symbol").agg(
        currency_code(F.max("currency")).alias("currency")
    )
    return lookup(bars, currencies, "symbol")


def _symbols_by_day(
    runs: DataFrame, log: DataFrame, master: DataFrame, source: str
) -> DataFrame:
    """Return each configured security's decoded symbol for every run date.

    Validity depends only on the date, so the log is evaluated per date rather than per run. The
    date array sent to every task has at most one element per calendar day.
    """
    run_days = runs.agg(collect_set("run_day")).scalar()
    parameter = col("parameter_id")
    matches_source = (parameter == Parameter.DATA_SOURCE) & (
        col("parameter_value") == source
    )
    configured = (
        log.filter(matches_source | (parameter == Parameter.TICKER))
        .withColumn("run_days", run_days)
        .withColumn("run_day", explode("run_days"))
        .filter(is_live(col("run_day")))
        .groupBy("security_id", "run_day")
        .agg(
            count_if(matches_source).alias("source_rows"),
            effective_entry(Parameter.TICKER).alias("ticker"),
        )
        .filter((col("source_rows") > 0) & col("ticker").isNotNull())
        .join(master, "security_id", "left_semi")
    )
    symbol = percent_decode(col("ticker.parameter_value")).alias("symbol")
    return configured.select("run_day", "security_id", symbol, "source_rows")
