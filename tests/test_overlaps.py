from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from cabstand.feeds import TIMESTAMP_TYPE
from cabstand.operators.overlaps import compute_daily_peak_concurrency
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def collect_daily_peaks(spark, *intervals: tuple) -> list[tuple]:
    intervals_df = create_df(
        spark,
        {"key": "string", "opens": TIMESTAMP_TYPE, "closes": TIMESTAMP_TYPE},
        intervals,
    )
    return collect_sorted_rows(
        compute_daily_peak_concurrency(intervals_df, ["key"], "opens", "closes")
    )


def test_adjacent_intervals_do_not_overlap_and_multi_day_intervals_carry_over(spark):
    assert collect_daily_peaks(
        spark,
        ("a", "2020-01-01 08:00", "2020-01-01 09:00"),
        ("a", "2020-01-01 09:00", "2020-01-05 00:00"),
        ("a", "2020-01-01 23:00", "2020-01-05 00:00:01"),
        ("a", "2020-01-05 12:00", "2088-01-01 00:00"),
        ("b", "2020-01-05 00:00", "2020-01-05 00:01"),
    ) == [
        ("a", date(2020, 1, 1), 3, 0, 2, datetime(2020, 1, 1, 23)),
        ("a", date(2020, 1, 5), 1, 1, 1, datetime(2020, 1, 5)),
        ("b", date(2020, 1, 5), 1, 0, 1, datetime(2020, 1, 5)),
    ]


def test_ignores_empty_reversed_and_null_bounded_intervals(spark):
    early = "2020-01-01 08:00"
    late = "2020-01-01 09:00"
    assert (
        collect_daily_peaks(
            spark,
            ("a", early, early),
            ("a", late, early),
            ("a", None, late),
            ("a", early, None),
        )
        == []
    )


def test_peak_concurrency_matches_brute_force(spark):
    rng, intervals = random.Random(5), []
    steps = [
        timedelta(hours=6),
        timedelta(minutes=50),
        timedelta(seconds=30),
        timedelta(microseconds=1),
    ]
    for _ in range(600):
        # DST starts in the session time zone on the second of these days, skipping an hour.
        start = (
            datetime(2019, 3, 9)
            + timedelta(days=rng.randrange(4))
            + rng.choice(steps) * rng.randrange(4)
        )
        intervals.append(
            (
                rng.choice(["a", "b", None]),
                start,
                start + rng.choice(steps) * rng.randint(1, 8),
            )
        )

    expected = []
    for key, day in {(key, start.date()) for key, start, _ in intervals}:
        key_intervals, midnight = [
            interval[1:] for interval in intervals if interval[0] == key
        ], datetime.combine(day, time())
        starts = sorted(start for start, _ in key_intervals if start.date() == day)
        concurrency = {
            ts: sum(start <= ts < end for start, end in key_intervals)
            for ts in (midnight, *starts)
        }
        carried_over = sum(start < midnight < end for start, end in key_intervals)
        peak_time = max(concurrency, key=concurrency.get)
        expected.append(
            (key, day, len(starts), carried_over, concurrency[peak_time], peak_time)
        )
    assert_same_rows(collect_daily_peaks(spark, *intervals), expected)
