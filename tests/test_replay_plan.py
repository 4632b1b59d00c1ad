"""Test that run replay shuffles normal days once and skew handling preserves the results."""

import random

from pricelake import schemas
from pricelake.operators.ordered import MIN_SLICE_ROWS_SETTING
from pricelake.operators.replay import replay_runs
from pricelake.session import session_settings
from tests.builders import at, make_df, collect_sorted_rows, write
from tests.test_plans import get_shuffle_keys


def test_only_skewed_days_are_shuffled_by_run(spark):
    randrange = random.Random(8).randrange
    observations = [
        write(
            n,
            at(randrange(30)),
            float(randrange(9)),
            run=at(randrange(40)),
            security=max(randrange(-60, 60), 0),
        )
        for n in range(400)
    ]
    observations_df = make_df(spark, schemas.OBSERVATIONS, observations)
    baseline_df = replay_runs(observations_df)
    assert not any("step" in keys for keys in get_shuffle_keys(baseline_df))
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        sliced_df = replay_runs(observations_df)
    assert any("step" in keys for keys in get_shuffle_keys(sliced_df))
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(baseline_df)
