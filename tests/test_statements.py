"""Test that queries expressible in SQL return the same rows as their DuckDB equivalents."""

import re

import pytest

from pricelake.cli import discover_queries
from pricelake.queries.sql import load_statement
from tests.comparison import assert_same_rows, data_folder, run_sql

QUERIES = discover_queries()
TIME_SLICED_QUERIES = [
    "feed_outages",
    "frozen_prices",
    "page_layout_changes",
    "price_spikes",
    "prices_in_chf",
    "rescale_minor_units",
    "source_disagreements",
    "stream_jump_alerts",
]
SALTED_QUERIES = [
    "collector_run_summary",
    "prices_in_chf",
    "quarantine_observations",
    "stream_source_health",
    "union_observations",
]


@pytest.mark.parametrize("name", TIME_SLICED_QUERIES)
def test_slicing_skewed_groups_preserves_results(spark, tiny_slices, name):
    folder = data_folder("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, load_statement(name))
    )


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_salted_joins_preserve_results(spark, no_broadcasts, name):
    folder = data_folder("sf0.001")
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, load_statement(name))
    )
