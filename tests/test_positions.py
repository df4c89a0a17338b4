"""Bank positions from a stream, on transfers made up for these tests and on the odd tables."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pitlake.streaming.positions import MESSAGE_COLUMNS, post_batch, read_positions, run_positions

SCHEMA = ("pk string, last_modified timestamp, creation_date date, currency string, debtor_participant_code string, "
          "creditor_participant_code string, response_code string, transaction_amount double")


def plain_positions(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[1] > latest[r[0]][1]:
            latest[r[0]] = r
    out = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for _, _, day, currency, debtor, creditor, code, amount in latest.values():
        value = Decimal(0) if amount is None or not math.isfinite(amount) else Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        sent, received = out[day, currency, debtor], out[day, currency, creditor]
        if code == "00":
            sent[0] += value
            received[1] += value
        else:
            sent[2] += 1
    return {(*k, s, r, r - s, n) for k, (s, r, n) in out.items()}


def _transfers(n, seed):
    rng = random.Random(seed)
    return [(f"p{rng.randrange(n // 3)}", datetime(2024, 3, 1 + k // 24 % 28, k % 24, k // 672), date(2024, 1, rng.randrange(1, 4)),
             rng.choice(["604", "840"]), rng.choice("abc"), rng.choice("abcd"), rng.choice(["00", "00", "05"]),
             rng.choice([None, float("nan"), float("inf"), 10.005, 0.1, 7.0, 1234.56])) for k in range(n)]


def test_positions_hold_after_every_batch_in_any_order(spark, tmp_path):
    rows = _transfers(240, 3)
    random.Random(4).shuffle(rows)
    source, root = str(tmp_path / "in"), str(tmp_path / "run")
    for upto in (120, 240):
        for start in range(upto - 120, upto, 40):
            spark.createDataFrame(rows[start:start + 40], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        out = run_positions(spark, source, root, max_files_per_trigger=1)
        assert {tuple(r) for r in out.collect()} == plain_positions(rows[:upto])


def test_a_replayed_batch_counts_once(spark, tmp_path):
    rows = _transfers(60, 5)
    tables = str(tmp_path / "messages"), str(tmp_path / "ledger")
    for key, part in (("0", rows[:30]), ("1", rows[30:]), ("1", rows[30:])):
        post_batch(spark.createDataFrame(part, SCHEMA), key, *tables)
    assert {tuple(r) for r in read_positions(spark, str(tmp_path)).collect()} == plain_positions(rows)


def test_positions_of_the_odd_tables(spark, odd, tmp_path):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/transfers.parquet").select(*MESSAGE_COLUMNS).collect()]
    out = {tuple(r) for r in run_positions(spark, f"{odd}/transfers.parquet", str(tmp_path)).collect()}
    want = plain_positions(rows)
    assert {r[:3] for r in out} == {r[:3] for r in want}
    nets = defaultdict(Decimal)
    for r in out:
        nets[r[:2]] += r[5]
    assert set(nets.values()) == {Decimal(0)}
