"""Latest versions, event times and predictions of transfers that are made up for these tests."""

import datetime

from pitlake.operators.dedupe import latest_by
from pitlake.plans.transfers import events


def test_rows_are_sorted_once_to_find_latest_versions(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, None), ("b", None, "z"), ("b", 2, "w"), (None, 1, "u"), (None, 2, "v"), ("c", None, None)],
        "k string, version int, text string")
    found = latest_by(rows, ["k"], "version")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort ") == 1 and "SortAggregate" not in plan and plan.count("Exchange") == 1
    assert {tuple(r) for r in found.collect()} == {("a", 3, "y"), ("b", 2, "w"), (None, 2, "v"), ("c", None, None)}


def test_event_times_do_not_depend_on_the_time_zone(spark):
    day = datetime.date(2024, 3, 31)
    texts = ["023000", "02:30:00", "240000", "126000", "12:3456", "", None]
    found = events.with_event_time(spark.createDataFrame([(day, t) for t in texts], "creation_date date, creation_time string"))
    half_past_two = datetime.datetime(2024, 3, 31, 2, 30)
    assert [r.creation_ts for r in found.collect()] == [half_past_two, half_past_two, None, None, None, None, None]
