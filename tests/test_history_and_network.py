"""Payer histories and distances to listed persons against plain Python versions, on rows made up for these tests."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from pitlake.plans.transfers import history, network, runs


def test_histories_equal_a_search_of_all_events(spark):
    rng = random.Random(2)
    start = datetime(2023, 12, 1)
    events = [(f"t{i}", rng.choice(["a", "a", "a", "b", None]), start + timedelta(minutes=rng.randrange(400 * 1440))) for i in range(400)]
    asked = [(i, rng.choice(["a", "b", "c", None]), start + timedelta(minutes=rng.randrange(420 * 1440))) for i in range(60)] + [(60, "a", None)]
    for days in (0, 7, 90):
        out = history.payer_history(spark.createDataFrame(events, "pk string, debtor_id string, creation_ts timestamp"),
                                    spark.createDataFrame(asked, "request int, debtor_id string, as_of timestamp"), days)
        want = sorted((i, pk) for i, payer, at in asked for pk, debtor, ts in events if at and payer and payer == debtor
                      and ts <= at and ts.date() >= at.date() - timedelta(days=days))
        assert sorted((r["request"], r["pk"]) for r in out.collect()) == want


def test_case_files_hold_what_came_before_the_latest_alert_of_the_day(spark):
    """A payer's only transfers are alerts on 1 and 3 March and another on 2 March."""
    rows = [(f"t{d}", "p", "bad" if d != 2 else "good", date(2024, 3, d), datetime(2024, 3, d, 12), 1.0) for d in (1, 2, 3)]
    rows += [("late", "p", "good", date(2024, 3, 3), datetime(2024, 3, 3, 13), None), ("old", "p", None, date(2023, 12, 2), datetime(2023, 12, 2), 2.0)]
    events = spark.createDataFrame(rows, "pk string, debtor_id string, creditor_id string, creation_date date, creation_ts timestamp, "
                                         "transaction_amount double")
    listed = spark.createDataFrame([("creditor", "bad"), ("creditor", "bad"), ("debtor", "good")], "side string, person_id string")
    cases = defaultdict(set)
    for r in history.alert_case_files(events, listed).collect():
        cases[r["case_day"].day].add((r["pk"], r["alert"]))
    assert cases == {1: {("t1", 1), ("old", 0)}, 3: {("t1", 1), ("t2", 0), ("t3", 1)}}


def plain_distances(pairs, starts):
    near, persons = defaultdict(set), set()
    for a, b in pairs:
        a, b = (None if x == "00000000" else x for x in (a, b))
        persons |= {a, b} - {None}
        if a and b:
            near[a].add(b)
            near[b].add(a)
    found = {p: (0, p) for p in persons & set(starts)}
    step = 0
    while any(h == step for h, _ in found.values()):
        new = defaultdict(set)
        for p, (h, s) in found.items():
            if h == step:
                for q in near[p]:
                    if q not in found:
                        new[q].add(s)
        step += 1
        found |= {q: (step, min(s)) for q, s in new.items()}
    return {p: found.get(p, (None, None)) for p in persons}


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(60)]
    pairs = [(rng.choice(names), rng.choice([*names, "00000000", None])) for _ in range(55)] + [("A", "B"), ("C", "B"), ("hub", "hub")]
    pairs += [("hub", n) for n in names[:20]] + [(f"c{i}", f"c{i + 1}") for i in range(7)] + [(None, "alone")]
    starts = ["A", "p3", "p40", "c0", "c5", "nobody", "00000000"]
    links = network.transfer_links(spark.createDataFrame(pairs, "debtor_id string, creditor_id string"))
    out = network.nearest_starts(links, spark.createDataFrame([(s,) for s in starts + starts], "person string"))
    assert {r["person"]: (r["steps"], r["start"]) for r in out.collect()} == plain_distances(pairs, starts)


def test_a_later_version_outside_the_window_takes_the_message_away(spark):
    run = {"run_id": "20240301_0001", "run_date": date(2024, 3, 1), "run_end_datetime": datetime(2024, 3, 1, 1)}
    rows = [("a", run["run_id"], date(2024, 3, 1), 1), ("b", run["run_id"], date(2024, 3, 1), 1), ("b", "other", date(2024, 4, 1), 2),
            ("c", "other", date(2024, 2, 1), 1), ("c", "other", date(2023, 2, 1), 2)]
    df = spark.createDataFrame([(p, r, d, datetime(2024, 5, v)) for p, r, d, v in rows],
                               "pk string, run_id string, creation_date date, last_modified timestamp")
    assert [r["pk"] for r in runs.near_run(df, run).collect()] == ["a"]


def test_training_sample_takes_the_last_days_present(spark):
    days = [1, 2, 4, 5, 6, 8, 9, 11, 12]
    df = spark.createDataFrame([(f"t{d}", "p", date(2024, 1, d), "320", None) for d in days],
                               "pk string, debtor_id string, creation_date date, transaction_type string, same_customer_flag string")
    picked = {r["sample_day"].day for r in runs.sample_training_set(df).collect()}
    assert picked == set(days[-7:])
