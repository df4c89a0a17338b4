"""Exact cut points and drift against plain Python, on rows made up for these tests."""

import math
import random
from datetime import date

from pitlake.operators.quantiles import cut_points
from pitlake.plans.transfers.drift import feature_drift


def plain_cuts(values, bins=10):
    ordered = sorted(values)
    return [ordered[math.ceil(k * len(ordered) / bins) - 1] for k in range(1, bins)]


def test_cut_points_equal_those_of_sorted_values(spark):
    rng = random.Random(5)
    groups = {"a": [float(rng.randrange(400)) for _ in range(997)], "b": [1.0] * 30 + [2.0], "c": [5.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    out = cut_points(rows.groupBy("g", "v").count(), "g", "v", "count", 10)
    assert {r["g"]: r["cuts"] for r in out.collect()} == {g: plain_cuts(values) for g, values in groups.items()}


def test_drift_equals_a_plain_count(spark):
    """Two recent days after a gap: one like the days before, one with larger amounts; rows that lack a value are left out."""
    rng = random.Random(6)
    rows = [(date(2024, 1, 1 + k % 9), rng.gauss(10, 3), float(k % 4)) for k in range(900)]
    rows += [(date(2024, 2, 1), rng.gauss(10, 3), float(k % 4)) for k in range(300)]
    rows += [(date(2024, 2, 9), rng.gauss(16, 3), 0.0) for _ in range(50)]
    odd = [(date(2024, 2, 20), float("nan"), 1.0), (date(2024, 2, 20), None, 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows + odd, "creation_date date, x double, y double")
    out = {(r["day"], r["feature"]): (r["transfers"], r["psi"]) for r in feature_drift(df, ["x", "y"], 2).collect()}
    recent = [date(2024, 2, 1), date(2024, 2, 9)]
    assert set(out) == {(d, f) for d in recent for f in "xy"}
    for place, feature in ((1, "x"), (2, "y")):
        before = [r[place] for r in rows if r[0] not in recent]
        cuts = plain_cuts(before)

        def shares(values):
            bins = [sum(c < v for c in cuts) for v in values]
            return [max(bins.count(b) / len(bins), 0.0001) for b in range(10)]

        for day in recent:
            now = [r[place] for r in rows if r[0] == day]
            psi = sum((q - p) * math.log(q / p) for p, q in zip(shares(before), shares(now)))
            assert out[day, feature][0] == len(now) and math.isclose(out[day, feature][1], psi, abs_tol=1e-12)
    assert out[recent[0], "x"][1] < 0.1 < out[recent[1], "x"][1]


def test_no_drift_without_earlier_rows(spark):
    df = spark.createDataFrame([(date(2024, 1, d), 1.0) for d in (1, 2)], "creation_date date, x double")
    assert feature_drift(df, ["x"]).isEmpty() and feature_drift(df.limit(0), ["x"]).isEmpty()
