"""Test that shuffle partition counts for windows over daily closes scale with input size."""

import pytest

from pricelake import schemas
from pricelake.analytics.payouts import compute_total_return_index
from tests.builders import daily_series, make_df, make_price_df, collect_sorted_rows
from tests.comparison import fixed_shuffle_partition_counts


def test_total_return_index_scales_partitions_for_large_input(spark, tiny_tasks):
    price_rows = [
        row
        for security_id in range(1200)
        for row in daily_series([10.0, 20.0], security_id)
    ]
    payouts_df = make_df(spark, schemas.TABLES["security_distributions"], [])
    index_df = compute_total_return_index(make_price_df(spark, price_rows), payouts_df)
    assert [
        num_partitions >= 24
        for num_partitions in fixed_shuffle_partition_counts(index_df)
    ] == [True, True]
    actual = [value for (value,) in collect_sorted_rows(index_df, "return_index")]
    assert actual == pytest.approx([100.0] * 1200 + [200.0] * 1200)
