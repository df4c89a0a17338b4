"""Progress marks of runs, written tables, model inputs and the training sample, on rows invented for these tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pitlake.plans.students import cleaning, enrollment
from pitlake.plans.transfers import events as ev
from pitlake.plans.transfers import runs
from pitlake.sources.parquet_io import refresh_period, stored
from pitlake.sources.tables import load


@pytest.fixture
def three_runs(spark):
    return (spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run_id string"),
            spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r1", "b"), ("r3", "c"), ("other", "d")], "run_id string, pk string"))


def test_scored_runs_are_done_and_runs_without_events_are_empty(spark, three_runs, tmp_path):
    seen = []
    out = runs.score_runs(*three_runs, lambda full: seen.extend(r.run_id for r in full.collect()), str(tmp_path / "marks"))
    assert sorted(seen) == ["r1", "r3"]
    assert sorted(map(tuple, out.collect())) == [("r1", 2, 2), ("r2", 0, -1), ("r3", 1, 2)]


def test_runs_whose_scoring_fails_stay_started(spark, three_runs, tmp_path):
    def fail(_):
        raise RuntimeError("no model")
    with pytest.raises(RuntimeError, match="no model"):
        runs.score_runs(*three_runs, fail, str(tmp_path / "marks"))
    marks = runs.marked_status(spark.read.parquet(str(tmp_path / "marks")))
    assert sorted(map(tuple, marks.collect())) == [("r1", 1), ("r2", -1), ("r3", 1)]


def test_ingest_splits_valid_and_rejected_versions_and_a_rerun_changes_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "ingest")
    want = load(spark, odd, "transfers").select("pk", "last_modified").distinct().count()
    for _ in range(2):
        assert ev.build_transfer_ingest(spark, odd, path).count() == want
    typed, rejected = spark.read.parquet(f"{path}/valid=true"), spark.read.parquet(f"{path}/valid=false")
    assert typed.count() + rejected.count() == want and rejected.count() > 0
    assert typed.where(F.size("reasons") > 0).isEmpty() and rejected.where(F.size("reasons") == 0).isEmpty()


def test_listed_transfers_are_written_apart(spark, sf001, tmp_path):
    path = str(tmp_path / "flags")
    flags = ev.build_watchlist_flags(spark, sf001, path)
    listed = flags.where("debtor_listed = 1 OR creditor_listed = 1").count()
    assert 0 < listed == spark.read.parquet(f"{path}/listed=true").count()
    assert flags.count() - listed == spark.read.parquet(f"{path}/listed=false").count()


def test_silver_table_keeps_types_and_rows_without_a_partition_value(spark, tmp_path):
    rows = [(202301, "a", date(2023, 5, 1)), (202302, "b", None), (None, "c", None)]
    df = spark.createDataFrame(rows, "periodo int, cod string, day date")
    for _ in range(2):
        out = stored(df, "silver", ["periodo"], str(tmp_path / "silver"))
    assert out.dtypes == df.dtypes and set(map(tuple, out.collect())) == set(rows)
    assert stored(df.limit(0), "none", ["periodo"]).dtypes == df.dtypes


def test_one_period_of_withdrawal_features_is_replaced(spark, sf001, tmp_path):
    path = str(tmp_path / "features")
    first = {tuple(r) for r in enrollment.build_term_withdrawal_features(spark, sf001, path).collect()}
    period = min(r[0] for r in first)
    # Wrong values put into one period for this test.
    refresh_period(spark.createDataFrame([(period, "wrong", 1, 1)], "periodo int, cod_alumno string, withdrew int, cum_withdrawals int"),
                   path, period)
    assert "wrong" in {r.cod_alumno for r in spark.read.parquet(path).where(F.col("periodo") == period).collect()}
    again = enrollment.build_term_withdrawal_features(spark, sf001, path, period)
    assert {tuple(r) for r in again.collect()} == first


def test_rejected_billing_lines_are_counted(spark, sf001, tmp_path):
    cleaning.build_clean_billing(spark, sf001, str(tmp_path / "silver"), str(tmp_path / "rejected"))
    counts = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert len(counts) == 1 and sum(counts[0]) > 0


def test_training_sample_takes_the_same_payers_at_any_number_of_shares(spark, monkeypatch):
    rows = [(f"t{i}", f"p{i % 40}", date(2024, 1, 1 + i % 3), "320", None) for i in range(240)]
    df = spark.createDataFrame(rows, "pk string, debtor_id string, creation_date date, transaction_type string, same_customer_flag string")
    picks = []
    for shares in (1, 7):
        monkeypatch.setattr(runs, "RANKING_SHARES", shares)
        out = runs.sample_training_set(df, payers_per_day=5)
        picks.append({(r.sample_day, r.debtor_id) for r in out.select("sample_day", "debtor_id").distinct().collect()})
    assert picks[0] == picks[1] and len(picks[0]) == 15


def test_run_history_reads_only_the_days_it_needs(spark, sf001):
    transfers = load(spark, sf001, "transfers")
    busy = runs.run_event_counts(transfers).join(load(spark, sf001, "fraud_runs"), "run_id")
    run = busy.orderBy(F.desc("events"), "run_id").first()
    near = ev.with_event_time(runs.near_run(transfers, run))
    whole = ev.with_event_time(ev.latest_versions(transfers))
    assert isinstance(run["run_end_datetime"], datetime)
    got = {tuple(r) for r in runs.run_history(near, run).collect()}
    assert got == {tuple(r) for r in runs.run_history(whole, run).collect()} and len(got) >= run["events"] > 0
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "creation_date" in plan.split("PushedFilters")[1].split("ReadSchema")[0]
