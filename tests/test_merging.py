"""Tests for merging skewed batches where both the batch and one hot security exceed a single task."""

import random

from pricelake.operators.compaction import compact_prices
from pricelake.operators.prices import upsert_prices
from pricelake.sources.day_table import DayTable, price_store
from pricelake.streaming.prices import CollectPrices
from tests.builders import (
    at,
    make_df,
    make_price_df,
    collect_sorted_rows,
    minute_series,
    write,
)
from tests.comparison import get_physical_plan


def test_large_batches_are_merged_without_extra_shuffle(
    spark, tmp_path, tiny_tasks, monkeypatch
):
    plans, original_save = [], DayTable._save

    def spy_save(table, df, mode):
        plans.append(get_physical_plan(df))
        original_save(table, df, mode)

    monkeypatch.setattr(DayTable, "_save", spy_save)
    choice = random.Random(5).choice
    prices = [None, 0.0, *map(float, range(1, 30))]
    writes = [
        write(
            seq,
            at(choice(range(60)), choice([0, -1])),
            choice(prices),
            security=choice([1, 1, 1, 2, 3]),
        )
        for seq in range(600)
    ]
    stored_df = make_price_df(spark, minute_series([3.0, 50.0, 49.0, 4.0, 5.0]))
    job = CollectPrices(
        price_store(spark, str(tmp_path / "store"), stored_df), str(tmp_path / "job")
    )
    for batch_id, bounds in enumerate([(0, 200), (400, 600), (200, 400)]):
        job.apply_batch(
            make_df(spark, job.input_schema, writes[slice(*bounds)]), batch_id
        )
    expected_df = compact_prices(
        upsert_prices(stored_df, make_df(spark, job.input_schema, writes))
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(expected_df)
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
