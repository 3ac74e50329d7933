"""Open incidents near a report, against a comparison of all pairs."""

import math
import random

import pytest

from incidentlab.operators.incidents import nearest_open

HOUR = 3_600_000_000


def compared_with_all(report, incidents, max_m):
    row_id, t, x, y = report
    if None in (t, x, y):
        return (None, None, None)
    near = [(math.hypot(i[3] - x, i[4] - y), -i[1], i[0]) for i in incidents
            if None not in i[1:] and i[1] <= t <= i[2] and i[0] != row_id]
    near = [n for n in near if n[0] <= max_m]
    return (min(near)[2], -min(near)[1], min(near)[0]) if near else (None, None, None)


@pytest.fixture(scope="module")
def made_up():
    """Reports and incidents on a coarse grid, so that distances, times and ids tie; one spot holds a third."""
    rng = random.Random(8)

    def place():
        return (0.0, 0.0) if rng.random() < 0.35 else (float(rng.randrange(-40, 40)) * 5, float(rng.randrange(-40, 40)) * 5)

    incidents = []
    for _ in range(900):
        start = rng.randrange(0, 30 * 24) * HOUR // 2
        incidents.append((f"f{rng.randrange(700)}", start, start + rng.choice((0, 1, 3, 60)) * HOUR, *place()))
    incidents += incidents[:50] + [("early", 5 * HOUR, 4 * HOUR, 0.0, 0.0), ("nowhere", 0, HOUR, None, 0.0), (None, HOUR, 2 * HOUR, 0.0, 0.0)]
    reports = [(f"f{rng.randrange(900)}", rng.randrange(0, 30 * 24) * HOUR // 2, *place()) for _ in range(1200)]
    return reports + reports[:40] + [("a", None, 0.0, 0.0), ("b", 0, None, 0.0), (None, HOUR, 0.0, 0.0)], incidents


@pytest.mark.parametrize("steps", [(0.0, 0.1), (), (0.0,)])
def test_nearest_open_matches_all_pairs(spark, made_up, steps):
    reports, incidents = made_up
    named = [i for i in incidents if i[0] is not None]
    r = spark.createDataFrame(reports, "id string, t long, x double, y double")
    i = spark.createDataFrame(named, "id string, t long, end long, x double, y double")
    got = nearest_open(r, i, 30.0, steps).collect()
    expected = [(*report, *compared_with_all(report, named, 30.0)) for report in reports]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    repeated = nearest_open(r, i.unionByName(i), 30.0, steps).collect()
    assert sorted(map(repr, repeated)) == sorted(map(repr, got))


def test_nothing_open(spark, made_up):
    r = spark.createDataFrame(made_up[0], "id string, t long, x double, y double")
    none = spark.createDataFrame([], "id string, t long, end long, x double, y double")
    assert nearest_open(r, none, 30.0).where("found_id IS NOT NULL").count() == 0
    assert nearest_open(r.limit(0), none, 30.0).count() == 0
