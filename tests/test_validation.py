"""Test observation validation against a security master that is too large to broadcast."""

from pricelake.operators import joins
from pricelake.operators.candidates import validate_observations
from tests.builders import at, collect_sorted_rows, tables, write
from tests.test_plans import get_shuffle_keys


def test_large_master_does_not_reshuffle_observations(spark, monkeypatch, tiny_tasks):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 10)
    observations = [write(n, at(), 1.0, security=n) for n in range(101)]
    inputs = tables(
        spark,
        security_master=[(n,) for n in range(100)],
        observations=[
            *observations,
            *observations,
            write(101, at(), 1.0, security=None),
        ],
    )
    validated_df = validate_observations(
        inputs.observations, inputs.master, inputs.feeds
    )
    assert get_shuffle_keys(validated_df) == ["seq"]
    assert collect_sorted_rows(validated_df, "seq", "error") == [
        (n, None if n < 100 else "unknown_security") for n in range(102)
    ]
