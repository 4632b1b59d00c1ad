"""Tests that the physical plans avoid unnecessary reads and shuffles."""

import re

import pytest

from pricelake.operators import bars, compaction, documents, prices
from pricelake.quality.series import frozen_prices
from pricelake.sources.day_table import price_store
from pricelake.sources.tables import Tables, scan_table
from tests.builders import (
    TODAY,
    at,
    daily_series,
    day,
    make_price_df,
    collect_sorted_rows,
)
from tests.comparison import (
    data_folder,
    fixed_shuffle_partition_counts,
    get_physical_plan,
)


@pytest.fixture
def inputs(spark):
    return Tables(spark, data_folder("sf0.001"))


def get_shuffle_keys(df):
    """Return the partitioning keys of each hash exchange, with expression IDs stripped."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_time_filters_are_pushed_down(inputs):
    dfs_by_filter = {
        r"GreaterThanOrEqual\(value_date.*LessThan\(": prices.filter_by_day(
            inputs.prices, TODAY
        ),
        r"GreaterThanOrEqual\(value_date": prices.filter_trailing_prices(
            inputs.prices, at()
        ),
        r"EqualTo\(run_ts": bars.filter_by_run(inputs.payloads, at()),
    }
    for filter_pattern, df in dfs_by_filter.items():
        assert re.search(f"PushedFilters: .*{filter_pattern}", get_physical_plan(df))


def test_scan_prunes_unused_columns(spark):
    path = f"{data_folder('sf0.001')}/symbols.parquet"
    scanned_df = scan_table(spark, path, "symbol STRING, currency STRING", ["currency"])
    assert "ReadSchema: struct<currency:string>" in get_physical_plan(scanned_df)


def test_upsert_shuffles_writes_and_their_keys_but_not_stored_prices(inputs):
    upserted_df = prices.upsert_prices(inputs.prices, inputs.observations)
    upserted_df.collect()
    final_plan = get_physical_plan(upserted_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("+- Exchange") == 2
        and "BroadcastHashJoin LeftAnti" in final_plan
    )


def test_change_export_reads_only_updated_and_expiring_partitions(
    spark, inputs, tmp_path
):
    store = price_store(spark, str(tmp_path))
    store.load(
        make_price_df(
            spark, [(1, at(0, n), 1.0) for n in (-402, -401, -400, -399, -1, 0)]
        )
    )
    changes_df = prices.compute_export_changes(
        store.read, prices.filter_by_day(inputs.observations, TODAY), at()
    )
    scanned_partitions = set(
        re.findall(r"day=([0-9-]+)", " ".join(changes_df.inputFiles()))
    )
    assert scanned_partitions == {str(day(n)) for n in (-401, -400, 0)}


def test_deduplication_compaction_and_ranking_each_shuffle_once(inputs):
    deduplicated_df = prices.deduplicate_writes(inputs.observations)
    for aggregated_df in (deduplicated_df, compaction.compact_prices(inputs.prices)):
        assert len(get_shuffle_keys(aggregated_df)) == 1
        assert "partial_max" in get_physical_plan(aggregated_df)
    assert len(get_shuffle_keys(compaction.rank_high_low_last(inputs.prices))) == 1


def test_all_payload_types_are_read_in_one_scan(inputs):
    candidates_df = documents.build_document_candidates(
        inputs.payloads, inputs.feeds, inputs.terms, inputs.master
    )
    assert len(re.findall("ReadSchema: .*body", get_physical_plan(candidates_df))) == 1


def test_running_aggregate_reuses_lag_lead_window_partitioning(inputs, tiny_slices):
    shuffle_keys = get_shuffle_keys(frozen_prices(inputs.prices))
    assert shuffle_keys == ["security_id, _visited", "security_id, first_time"]


def test_lag_lead_window_partition_count_scales_with_input_size(spark, tiny_tasks):
    changing_rows = [
        row for n in range(1, 200) for row in daily_series(map(float, range(100)), n)
    ]
    frozen_df = frozen_prices(
        make_price_df(spark, changing_rows + daily_series([1.0, *[2.0] * 5, 3.0], 0))
    )
    assert [
        num_partitions >= 100
        for num_partitions in fixed_shuffle_partition_counts(frozen_df)
    ] == [True]
    assert collect_sorted_rows(frozen_df) == [(0, at(0, 1), at(0, 5), 2.0, 5, 5)]
