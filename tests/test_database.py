"""Tests for JDBC reads and writes against an in-memory Derby database in the driver JVM."""

import uuid

import pytest

from pricelake import schemas
from pricelake.plans.collect import collect_documents
from tests.builders import at, minute_series, tables, write

STORED_PRICES = minute_series([3.0, 4.0, 5.0, 6.0], days=-30) + minute_series(
    [5.0, 9.0, 1.0, 4.0]
)


def test_price_columns_map_to_database_names():
    expected = ["SecurityID", "ValueDate", "PriceLC", "Currency", "Source"]
    assert list(map(schemas.database_name, schemas.PRICE_COLUMNS)) == expected
