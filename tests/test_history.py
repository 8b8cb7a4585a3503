import random
from datetime import timedelta

import pytest

from tablewright import SnapshotRule
from tablewright.operators.history import audit, point_in_time_join, versions_as_of
from tests.support import LARGE_DATA_CONF, assert_rows_equal, at, frame, settings

HISTORY_SCHEMA = (
    "scd_id string, k int, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz"
)
SNAPSHOT_RULE = SnapshotRule("k")


@pytest.fixture(params=[(1, False), (1, True), (86_400_000_007, True)], ids=str)
def tangle(request, spark):
    """Yield random SCD versions with nested and overlapping intervals, and timestamps to query.

    The timestamps are near the Unix epoch and fall on and between the interval boundaries.
    """
    step_micros, use_large_data_conf = request.param
    rng = random.Random(step_micros)
    timestamps = [
        at("1970-01-01") + timedelta(microseconds=step_micros * n)
        for n in range(-60, 120)
    ]
    versions = []
    for i in range(150):
        start = rng.randrange(2, 130)
        end = timestamps[start + rng.choice([-2, 0, 1, 1, 2, 3, 5, 9, 17, 40])]
        start, end = (
            None if rng.random() < 0.05 else ts for ts in (timestamps[start], end)
        )
        versions.append((f"v{i}", rng.choice([0, 0, 0, 0, 1, 2, 3, 4]), start, end))
    with settings(spark, LARGE_DATA_CONF if use_large_data_conf else {}):
        yield versions, timestamps


def get_versions_valid_at(versions, key, ts):
    return [
        (start, scd_id)
        for scd_id, k, start, end in versions
        if k == key and start and ts and start <= ts and (end is None or end > ts)
    ]


def get_latest_scd_id_at(versions, key, ts):
    return max(get_versions_valid_at(versions, key, ts), default=(None, None))[1]


def test_point_in_time_join_matches_brute_force(spark, tangle):
    versions, timestamps = tangle
    facts = [
        (key, ts) for key in (None, 0, 0, 1, 2, 3, 4, 5) for ts in (None, *timestamps)
    ]
    joined_df = point_in_time_join(
        frame(spark, "k int, t timestamp_ntz", *facts),
        frame(spark, HISTORY_SCHEMA, *versions),
        SNAPSHOT_RULE,
        at="t",
        take="scd_id",
    )
    assert_rows_equal(
        joined_df, *((*fact, get_latest_scd_id_at(versions, *fact)) for fact in facts)
    )


def test_versions_as_of_matches_brute_force(spark, tangle):
    versions, timestamps = tangle
    actual_df = versions_as_of(
        frame(spark, HISTORY_SCHEMA, *versions), SNAPSHOT_RULE, timestamps[::17]
    )
    expected = [
        (ts, k, get_latest_scd_id_at(versions, k, ts))
        for ts in timestamps[::17]
        for k in range(5)
    ]
    assert_rows_equal(
        actual_df.select("as_of", "k", "scd_id"), *(row for row in expected if row[2])
    )


def test_audit_matches_brute_force(spark, tangle):
    versions, timestamps = tangle
    expected = set()
    for scd_id, key, start, end in versions:
        valid_per_ts = (get_versions_valid_at(versions, key, ts) for ts in timestamps)
        problems = {
            "no_start": start is None,
            "inverted": start and end and end < start,
            "several_open": not end
            and sum(v[1] == key and not v[3] for v in versions) > 1,
            "overlap": any(
                len(valid) > 1 and (start, scd_id) in valid for valid in valid_per_ts
            ),
        }
        expected |= {
            (scd_id, key, problem) for problem, detected in problems.items() if detected
        }
    assert_rows_equal(
        audit(frame(spark, HISTORY_SCHEMA, *versions), SNAPSHOT_RULE), *expected
    )
