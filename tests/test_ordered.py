"""Test the skew-aware window functions and the rate limiter against Python reference implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from sensorloom.operators import ordered, rate_limit
from sensorloom.operators.skew import split_hot_keys
from tests.support import T0, dicts, frame, timestamp_at, sorted_tuples

ARRIVALS_SCHEMA = "sender string, arrival_ts timestamp_ntz, message_seq bigint"
SECOND = timedelta(seconds=1)


@pytest.fixture(params=["plain", "split"])
def either_path(request):
    if request.param == "split":
        request.getfixturevalue("hot_keys")


def skewed_rows() -> list[dict]:
    """Return rows with one hot key (whose ``rare`` column is mostly null), a null key and many small keys."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 300 + [None] * 60 + [f"small{rng.randrange(30)}" for _ in range(90)]
    )
    rows = [
        {
            "key": key,
            "time": rng.randrange(20),
            "id": row_id,
            "value": rng.randrange(-9, 9),
        }
        for row_id, key in enumerate(keys)
    ]
    for row in rows:
        row["rare"] = (
            row["id"] if rng.random() < (0.01 if row["key"] == "hot" else 0.3) else None
        )
    rng.shuffle(rows)
    return rows


def test_window_functions_match_python_reference(spark, either_path):
    rows = skewed_rows()
    df = frame(spark, "key string, time int, id int, value int, rare int", rows)
    expected = {"total": {}, "known": {}, "before": {}}
    sorted_rows = sorted(
        rows, key=lambda row: (str(row["key"]), row["time"], row["id"])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row["key"]):
        total, last_non_null, preceding_ids = 0, None, []
        for row in group:
            total += row["value"]
            for column, value in (
                ("total", total),
                ("known", last_non_null),
                ("before", preceding_ids[-70:]),
            ):
                expected[column][row["id"]] = value
            last_non_null = last_non_null if row["rare"] is None else row["rare"]
            preceding_ids.append(row["id"])

    window_args = (["key"], ["time", "id"])
    results = {
        "total": ordered.with_running_total(df, *window_args, col("value"), "total"),
        "known": ordered.with_previous_non_null(df, *window_args, col("rare"), "known"),
        "before": ordered.with_preceding_values(
            df, *window_args, col("id"), 70, "before"
        ),
    }
    for column, result_df in results.items():
        assert result_df.columns == [*df.columns, column]
        assert sorted_tuples(result_df, "id", column) == sorted(
            expected[column].items()
        )


def test_medians_are_exact(spark, either_path):
    groups = {
        "one": [4],
        "even": [1, 2, 9, 30],
        "odd": [1, 5, 5, 7, 80],
        "copies": [2] * 50 + [3] * 50,
    }
    groups["many"] = random.Random(2).sample(range(10**6), 400)
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    medians_df = ordered.compute_exact_medians(
        frame(spark, "key string, value bigint", rows), ["key"], "value"
    )
    assert dict(sorted_tuples(medians_df, "key", "median")) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_split_hot_keys_selects_only_most_frequent_keys(spark, hot_keys):
    df = frame(
        spark,
        "key string",
        [{"key": key} for key in ["a"] * 9 + [None] * 8 + ["b"] * 7 + ["c"]],
    )
    regular_df, hot_df = split_hot_keys(df, ["key"], largest=2)
    assert sorted_tuples(hot_df, "key") == [(None,)] * 8 + [("a",)] * 9
    assert sorted_tuples(regular_df, "key") == [("b",)] * 7 + [("c",)]


def test_rate_limit_windows_start_at_first_arrival_not_clock_boundary(spark):
    offsets = [0.6, 0.9, 1.2, 1.599999, 1.6, 1.7, 2.5]
    rows = [
        {"sender": "a", "arrival_ts": timestamp_at(offset), "message_seq": seq}
        for seq, offset in enumerate(offsets)
    ]
    arrivals_df = frame(spark, ARRIVALS_SCHEMA, rows)
    assert sorted_tuples(
        rate_limit.judged(arrivals_df, 2, SECOND).filter("admitted"), "message_seq"
    ) == [(0,), (1,), (4,), (5,)]
    summary_df = rate_limit.summarize_windows(arrivals_df, 2, SECOND)
    assert sorted_tuples(
        summary_df, "window_start", "admitted", "refused", "first_refused_seq"
    ) == [
        (timestamp_at(0.6), 2, 2, 2),
        (timestamp_at(1.6), 2, 1, 6),
    ]


def test_rate_limit_windows_match_python_reference_including_continuous_senders(
    spark, either_path
):
    rng = random.Random(3)
    gap_generators = {
        "steady": lambda: 0.6,
        "dense": lambda: rng.random() / 10,
        "edgy": lambda: rng.choice([0, 0, 0.5, 0.999999, 1, 1.000001]),
        "pausing": lambda: rng.choice([0.3, 0.7, 0.9, 17, 4000]),
    }
    rows = [{"sender": "alone", "arrival_ts": T0}]
    for sender, next_gap in gap_generators.items():
        arrival_ts = datetime(1969, 12, 31, 23, 59) if sender == "edgy" else T0
        for _ in range(1500):
            arrival_ts += timedelta(seconds=next_gap())
            rows.append({"sender": sender, "arrival_ts": arrival_ts})

    expected, window_starts = [], {}
    for seq, row in enumerate(rows):
        row["message_seq"] = seq
        if (
            row["sender"] not in window_starts
            or row["arrival_ts"] >= window_starts[row["sender"]] + SECOND
        ):
            window_starts[row["sender"]] = row["arrival_ts"]
        expected.append({**row, "window_start": window_starts[row["sender"]]})

    rng.shuffle(rows)
    windowed_df = rate_limit.judged(
        frame(spark, ARRIVALS_SCHEMA, rows), 1, SECOND
    ).drop("admitted")
    assert dicts(windowed_df, "message_seq") == expected
