"""Overlapping rides against a comparison of every pair."""

from __future__ import annotations

import datetime as dt
import random

from fleetpulse.operators.planning import overlapping_rides

SCHEMA = (
    "ride_id string, scooter_id string, market_id int, started_at timestamp, ended_at timestamp, "
    "fare_usd decimal(18,4), ingested_at timestamp"
)
DAY = dt.datetime(2024, 2, 1)


def ride(number: int, scooter: str, start: int, end: int, arrived: int = 0) -> tuple:
    minute = dt.timedelta(minutes=1)
    return (f"r{number}", scooter, 1, DAY + start * minute, DAY + end * minute, None, DAY + arrived * minute)


def found(spark, rows: list[tuple]) -> dict[str, int]:
    return {r.ride_id: r.overlapping_rides for r in overlapping_rides(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_touching_rides_do_not_overlap(spark):
    rows = [ride(1, "a", 600, 630), ride(2, "a", 620, 640), ride(3, "a", 640, 650), ride(4, "b", 600, 700)]
    assert found(spark, rows + rows) == {"r1": 1, "r2": 1}
    corrected = ride(2, "a", 640, 645, arrived=5)
    assert found(spark, [*rows, corrected]) == {"r2": 1, "r3": 1}
    assert found(spark, []) == {}


def test_counts_equal_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for i in range(400):  # up to three days, some without duration, many at equal times
        start = draw.randrange(0, 4320, 20)
        rows.append(ride(i, draw.choice("aaab"), start, start + draw.choice([0, 0, 20, 40, 60, 1500])))
    expected = {
        a[0]: n
        for a in rows
        if (n := sum(a[0] != b[0] and a[1] == b[1] and a[3] < b[4] and b[3] < a[4] for b in rows))
    }
    assert found(spark, rows) == expected
