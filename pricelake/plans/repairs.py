"""Jobs that fix issues found by the data quality reports: price gaps and duplicate securities."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.operators import consolidation, tickers
from pricelake.operators.bars import get_closing_bars
from pricelake.operators.grouping import collect_distinct_days
from pricelake.plans.maintenance import write_prices
from pricelake.quality.duplicates import find_duplicate_security_groups
from pricelake.sources.day_table import DayTable
from pricelake.sources.files import Location
from pricelake.sources.scratch import materialize
from pricelake.sources.tables import Tables

logger = logging.getLogger(__name__)


def fill_gaps(
    tables: Tables, store: DayTable, day: date, source: str = tickers.BAR_SOURCE
) -> DataFrame:
    """Backfill missing daily prices from closing bars for the securities configured on ``day``.

    Return the upserted rows. Only dates with bars are read, only dates with gaps are rewritten, and
    a rerun is a no-op.
    """
    configured_tickers = tickers.resolve_tickers(tables.log, tables.master, day, source)
    closes = materialize(get_closing_bars(tables.bars))
    existing_prices = store.read(collect_distinct_days(closes, "value_day"))
    missing = materialize(
        tickers.find_missing_closes(
            configured_tickers, closes, tables.symbols, existing_prices, source
        )
    )
    write_prices(store, missing, precedence=())
    return missing


def consolidate(tables: Tables, output_dir: str, day: date) -> DataFrame:
    """Copy the five stored tables to ``output_dir`` with one canonical ID per instrument.

    Return the merged prices. The output can be used as an input table directory. It also contains
    ``id_map.parquet`` and ``displaced_prices.parquet``, so no price is lost. Existing data is never
    overwritten: ``output_dir`` must be new or empty.
    """
    if Location(tables.spark, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}.parquet"
        df.write.parquet(path)
        logger.info("wrote %s", path)
        return tables.spark.read.schema(df.schema).parquet(path)

    groups = find_duplicate_security_groups(tables.master, tables.log, day)
    id_map = write_and_reload("id_map", groups.withColumnRenamed("group_id", "new_id"))
    duplicate_id_map = id_map.filter(col("group_size") > 1).drop("group_size")
    superseded_ids = duplicate_id_map.filter(col("security_id") != col("new_id"))
    write_and_reload(
        "security_master",
        tables.master.join(superseded_ids, "security_id", "left_anti"),
    )
    for name in ("security_parameter_log", "security_distributions", "security_values"):
        write_and_reload(
            name, consolidation.with_new_ids(tables.read(name), duplicate_id_map)
        )
    merged = write_and_reload(
        "security_prices",
        consolidation.merge_histories(tables.prices, duplicate_id_map),
    )
    write_and_reload(
        "displaced_prices",
        consolidation.displaced_prices(tables.prices, duplicate_id_map, merged),
    )
    return merged
