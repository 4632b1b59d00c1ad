"""Test gap filling and duplicate security consolidation against hand-computed results."""

import pytest

from pricelake.plans import repairs
from pricelake.sources.day_table import price_store
from pricelake.sources.tables import Tables
from tests.builders import (
    NAN,
    TODAY,
    at,
    data_files,
    day,
    make_price_df,
    collect_sorted_rows,
    tables,
)


def test_only_days_without_a_price_are_filled(spark, tmp_path):
    inputs = tables(
        spark,
        security_master=[(1,), (2,)],
        security_parameter_log=[
            *[(1, 20, "bar_feed")] * 2,
            (1, 21, "%5ES"),
            (2, 20, "bar_feed"),
            (2, 21, None),
        ],
        symbols=[("^S", "GBp")] * 2,
        bars=[
            (1, at(9), "^S", "1m", at(1), -2.0),
            (2, at(8), "^S", "1m", at(1), 3.0),
            (3, at(9), "^S", "1m", at(2), NAN),
            (4, at(9), "^S", "1d", at(5), 4.0),
            (5, at(9), "^S", "1d", at(0, -1), 5.0),
            (6, at(9), "^S", "1d", at(0, -5), 6.0),
            (7, at(9), "^S", "1h", at(0, -6), 7.0),
        ],
    )
    store = price_store(spark, str(tmp_path))
    existing_row = (1, at(30, -1), 9.0, "CHF", "desk")
    store.load(make_price_df(spark, [existing_row, (1, at(1), None)]))
    files_before = data_files(tmp_path / "data" / f"day={day(-1)}")

    sunday_row = (1, at(0, -5), 6.0, "GBP", "bar_feed")
    today_row = (1, at(1), -2.0, "GBP", "bar_feed")
    assert collect_sorted_rows(repairs.fill_gaps(inputs, store, TODAY)) == [
        (*sunday_row, "1d"),
        (*today_row, "1m"),
    ]
    assert repairs.fill_gaps(inputs, store, TODAY).isEmpty()
    assert collect_sorted_rows(store.read()) == [sunday_row, existing_row, today_row]
    assert files_before.items() <= data_files(tmp_path).items()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_consolidation_merges_duplicate_securities_without_losing_prices(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    inputs = tables(
        spark,
        security_master=[
            (1, "A", "One"),
            (2, "a ", "Two"),
            (3, "B", "two"),
            (4, "C", "Four"),
        ],
        security_prices=[
            (1, at(0), 1.0),
            (2, at(0), 2.0, "EUR"),
            (3, at(0), None),
            (3, at(1), None),
            (4, at(0), 4.0),
            (9, at(0), 9.0),
        ],
        security_parameter_log=[(3, 60, "fund")] * 2,
        security_distributions=[(7, 2), (8, 9)],
        security_values=[(3, TODAY, 30), (4, TODAY, 30)],
    )
    assert collect_sorted_rows(repairs.consolidate(inputs, str(tmp_path), TODAY)) == [
        (1, at(0), 2.0, "EUR", None, 2, 3),
        (1, at(1), None, None, None, 3, 1),
        (4, at(0), 4.0, None, None, 4, 1),
        (9, at(0), 9.0, None, None, 9, 1),
    ]
    outputs = Tables(spark, str(tmp_path), strict=True)
    assert collect_sorted_rows(outputs.master, "security_id") == [(1,), (4,)]
    assert collect_sorted_rows(outputs.log, "security_id") == [(1,), (1,)]
    assert collect_sorted_rows(
        outputs.distributions, "distribution_id", "security_id"
    ) == [(7, 1), (8, 9)]
    assert collect_sorted_rows(outputs.values, "security_id") == [(1,), (4,)]
    id_map_df = spark.read.parquet(str(tmp_path / "id_map.parquet"))
    assert collect_sorted_rows(id_map_df, "security_id", "new_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    displaced_df = spark.read.parquet(str(tmp_path / "displaced_prices.parquet"))
    assert collect_sorted_rows(
        displaced_df, "security_id", "price_lc", "new_id", "winner_id"
    ) == [
        (1, 1.0, 1, 2),
        (3, None, 1, 2),
    ]


def test_consolidation_fails_if_output_exists(spark, tmp_path):
    (tmp_path / "security_prices.parquet").mkdir()
    with pytest.raises(FileExistsError):
        repairs.consolidate(tables(spark), str(tmp_path), TODAY)
