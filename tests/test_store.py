"""Test partition overwrites, partition pruning and crash recovery in the day-partitioned store."""

from types import SimpleNamespace

import pytest

from pricelake import schemas
from pricelake.plans import maintenance
from pricelake.sources import day_table, scratch
from pricelake.sources.day_table import DayTable, HistoryError, price_store
from pricelake.sources.outcomes import RunOutcomes
from pricelake.sources.tables import SchemaError, Tables
from tests.builders import (
    NAN,
    TODAY,
    at,
    data_files,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    minute_series,
    write,
)

PREVIOUS_DAY_PRICES = minute_series([5.0, 9.0, 1.0, 4.0, 6.0], days=-1)
CURRENT_DAY_PRICES = minute_series([5.0, 9.0, 1.0, 4.0, 6.0])
DOWNSAMPLED_PRICES = [
    CURRENT_DAY_PRICES[1],
    CURRENT_DAY_PRICES[2],
    CURRENT_DAY_PRICES[4],
]


@pytest.fixture
def store(spark, tmp_path):
    table = price_store(spark, str(tmp_path / "store"))
    table.load(make_price_df(spark, PREVIOUS_DAY_PRICES + CURRENT_DAY_PRICES))
    return table


def test_compaction_rewrites_only_target_partition(spark, store, tmp_path):
    other_partition = tmp_path / "store" / "data" / f"day={day(-1)}"
    files_before = data_files(other_partition)
    assert maintenance.compact_store(store, [TODAY]) == 2
    assert maintenance.compact_store(store, [TODAY]) == 0
    assert files_before and data_files(other_partition) == files_before
    assert (
        collect_sorted_rows(spark.read.parquet(str(other_partition.parent)).drop("day"))
        == PREVIOUS_DAY_PRICES + DOWNSAMPLED_PRICES
    )
    assert not list((tmp_path / "store" / "staged").iterdir())


def test_read_scans_only_requested_partitions(store):
    assert all(f"day={TODAY}" in path for path in store.read([TODAY]).inputFiles())
    assert collect_sorted_rows(store.read([TODAY, day(5)])) == CURRENT_DAY_PRICES
    assert store.read([]).isEmpty()


def test_crash_during_partition_overwrite_loses_no_data(
    spark, store, tmp_path, monkeypatch
):
    def fail_mid_write(*_):
        for path in data_files(tmp_path / "store" / "data" / f"day={TODAY}"):
            path.unlink()
        raise ConnectionError("simulated loss of the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DayTable, "_write", fail_mid_write)
        maintenance.compact_store(store, [TODAY])

    reopened_store = price_store(spark, str(tmp_path / "store"))
    assert (
        collect_sorted_rows(reopened_store.read())
        == PREVIOUS_DAY_PRICES + DOWNSAMPLED_PRICES
    )
    new_row = (2, at(), 1.0, "CHF", "desk")
    maintenance.write_prices(
        reopened_store, make_price_df(spark, [new_row]), ["source"]
    )
    parquet_df = spark.read.parquet(str(tmp_path / "store" / "data")).drop("day")
    assert (
        collect_sorted_rows(reopened_store.read())
        == collect_sorted_rows(parquet_df)
        == [*PREVIOUS_DAY_PRICES, *DOWNSAMPLED_PRICES, new_row]
    )


def test_failed_before_commit_hook_leaves_store_unchanged(spark, store):
    snapshots = []

    def capture_and_fail(staged_df):
        snapshots.extend(
            [collect_sorted_rows(staged_df), collect_sorted_rows(store.read([TODAY]))]
        )
        raise ConnectionError("simulated loss of the cluster")

    with pytest.raises(ConnectionError):
        store.replace_days(
            [TODAY],
            make_price_df(spark, DOWNSAMPLED_PRICES),
            before_commit=capture_and_fail,
        )
    assert snapshots == [DOWNSAMPLED_PRICES, CURRENT_DAY_PRICES]
    assert collect_sorted_rows(store.read()) == PREVIOUS_DAY_PRICES + CURRENT_DAY_PRICES


def test_overwrite_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(ValueError, match="outside the days"):
        store.replace_days([TODAY], make_price_df(spark, PREVIOUS_DAY_PRICES[:1]))
    assert collect_sorted_rows(store.read()) == PREVIOUS_DAY_PRICES + CURRENT_DAY_PRICES


def test_written_partition_overrides_history_even_when_empty(spark, tmp_path):
    layered_store = price_store(
        spark,
        str(tmp_path),
        history=make_price_df(spark, PREVIOUS_DAY_PRICES + CURRENT_DAY_PRICES),
    )
    assert collect_sorted_rows(layered_store.read([TODAY])) == CURRENT_DAY_PRICES
    layered_store.replace_days([TODAY], make_price_df(spark, []))
    assert collect_sorted_rows(layered_store.read()) == PREVIOUS_DAY_PRICES


def test_layered_store_rejects_missing_or_mismatched_history(spark, tmp_path):
    def get_or_create_history(name):
        make_price_df(spark, PREVIOUS_DAY_PRICES + CURRENT_DAY_PRICES).write.mode(
            "ignore"
        ).parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    path = str(tmp_path / "store")
    maintenance.compact_store(
        price_store(spark, path, get_or_create_history("own")), [TODAY]
    )
    assert (
        collect_sorted_rows(
            price_store(spark, path, get_or_create_history("own")).read()
        )
        == PREVIOUS_DAY_PRICES + DOWNSAMPLED_PRICES
    )
    for invalid_store in (
        price_store(spark, path),
        price_store(spark, path, get_or_create_history("other")),
    ):
        with pytest.raises(HistoryError, match="own"):
            invalid_store.read()
        with pytest.raises(HistoryError):
            invalid_store.replace_days([TODAY], make_price_df(spark, []))
    price_store(spark, path).load(make_price_df(spark, CURRENT_DAY_PRICES))
    assert collect_sorted_rows(price_store(spark, path).read()) == CURRENT_DAY_PRICES


def test_patches_apply_in_order_until_partition_is_rewritten(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_table, "MAX_SMALL_WRITES", 2)
    files_before = data_files(tmp_path)
    corrected_row = (1, at(0), None, None, "page")
    store.patch(
        TODAY, make_price_df(spark, []), make_price_df(spark, CURRENT_DAY_PRICES[:2])
    )
    store.patch(TODAY, make_price_df(spark, [corrected_row]), make_price_df(spark, []))
    assert files_before.items() <= data_files(tmp_path).items()
    assert collect_sorted_rows(store.read()) == [
        *PREVIOUS_DAY_PRICES,
        corrected_row,
        *CURRENT_DAY_PRICES[2:],
    ]
    store.patch(
        TODAY, make_price_df(spark, []), make_price_df(spark, CURRENT_DAY_PRICES[4:])
    )
    parquet_df = spark.read.parquet(str(tmp_path / "store" / "data")).drop("day")
    assert (
        collect_sorted_rows(store.read())
        == collect_sorted_rows(parquet_df)
        == [*PREVIOUS_DAY_PRICES, corrected_row, *CURRENT_DAY_PRICES[2:4]]
    )


def test_reload_overwrites_data_and_preserves_unrelated_files(spark, store, tmp_path):
    (tmp_path / "store" / "notes.txt").write_text("kept")
    summary_df = maintenance.load_prices(
        Tables(spark, security_prices=make_price_df(spark, DOWNSAMPLED_PRICES)), store
    )
    assert collect_sorted_rows(summary_df) == [(TODAY, 3, 1, 0, at(1), at(4), 1.0, 9.0)]
    assert (tmp_path / "store" / "notes.txt").exists()


@pytest.mark.parametrize(
    "rows", [CURRENT_DAY_PRICES + CURRENT_DAY_PRICES[:1], [(None, at())], [(1, None)]]
)
def test_load_rejects_duplicate_or_null_keys_before_writing(spark, store, rows):
    with pytest.raises(maintenance.KeyViolation):
        maintenance.load_prices(
            Tables(spark, security_prices=make_price_df(spark, rows)), store
        )
    assert store.read().count() == 10


def test_load_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = make_price_df(spark, CURRENT_DAY_PRICES).selectExpr(
        "security_id", "value_date", "'1' AS price_lc"
    )
    invalid_df.write.parquet(str(tmp_path / "security_prices.parquet"))
    with pytest.raises(SchemaError, match="price_lc is string.*currency is missing"):
        maintenance.load_prices(
            Tables(spark, str(tmp_path)), price_store(spark, str(tmp_path))
        )


def test_upsert_records_rejected_rows_and_is_idempotent(spark, store, tmp_path):
    observations = [
        write(1, at(0), 7.0),
        write(2, at(0, -1), NAN),
        write(3, at(0, -700), 2.0),
    ]
    observations_df = make_df(spark, schemas.OBSERVATIONS, observations * 2)
    audit_path = str(tmp_path / "audit")
    files_before = data_files(tmp_path / "store" / "data" / f"day={day(-1)}")
    for _ in range(2):
        assert maintenance.apply_observations(observations_df, store, audit_path) == {
            "bad_number": 1
        }
        assert collect_sorted_rows(store.read()) == [
            observations[2][1:6],
            *PREVIOUS_DAY_PRICES,
            observations[0][1:6],
            *CURRENT_DAY_PRICES[1:],
        ]
    assert collect_sorted_rows(
        RunOutcomes(spark, audit_path, "upsert").rejected(), "seq"
    ) == [(2,)]
    assert files_before.items() <= data_files(tmp_path).items()


def test_scratch_tables_use_configured_checkpoint_directory(spark):
    (path,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in path


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=context))
