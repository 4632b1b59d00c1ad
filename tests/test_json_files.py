"""Tests that JSON array files, which are not splittable, stay small as a dataset grows."""

import json

import pytest

from pricelake.sources.json_files import JSON_ARRAYS, export_json


@pytest.mark.parametrize("order_by", [["id"], []])
def test_json_array_export_limits_rows_per_file(spark, tmp_path, tiny_tasks, order_by):
    df = spark.range(2399, -1, -1, numPartitions=2)
    assert export_json(df, str(tmp_path), order_by, JSON_ARRAYS) == 2400
    arrays = [json.loads(path.read_text()) for path in sorted(tmp_path.glob("part-*"))]
    ids = [row["id"] for array in arrays for row in array]
    assert (ids if order_by else sorted(ids)) == list(range(2400))
    assert max(map(len, arrays)) <= 150
