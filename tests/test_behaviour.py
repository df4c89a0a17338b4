import pytest

from pitlake.plans.transfers import behaviour as bh
from tests.oracle import assert_same

CASES = [
    (bh.build_payer_velocity, bh.PAYER_VELOCITY_SQL),
    (bh.build_daypart_velocity, bh.DAYPART_VELOCITY_SQL),
    (bh.build_channel_share, bh.CHANNEL_SHARE_SQL),
    (bh.build_pair_velocity, bh.PAIR_VELOCITY_SQL),
    (bh.build_amount_share, bh.AMOUNT_SHARE_SQL),
    (bh.build_payee_fan_in, bh.PAYEE_FAN_IN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trailing_features_match_brute_force(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_rows_without_key_or_time_get_no_frame(spark):
    from pyspark.sql import functions as F

    from pitlake.operators.trailing import trailing_sums
    # Invented rows: two events of one payer a day apart, one with no payer, one with no time.
    rows = [("a", "p1", "2024-03-01 10:00:00"), ("b", "p1", "2024-03-02 09:00:00"),
            ("c", None, "2024-03-02 09:30:00"), ("d", "p1", None)]
    df = spark.createDataFrame(rows, "pk string, payer string, t string").selectExpr(
        "pk", "payer", "CAST(t AS TIMESTAMP) AS creation_ts")
    out = {r["pk"]: (r["n_1d"], r["n_7d"]) for r in
           trailing_sums(df, ["payer"], {"n": F.lit(1)}, (1, 7)).collect()}
    assert out == {"a": (1, 1), "b": (1, 2)}
