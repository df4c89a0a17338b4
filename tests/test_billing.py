import pytest

from pitlake.plans.students import billing as bl
from pitlake.plans.students import cleaning as cl
from tests.oracle import assert_same

CASES = [
    (cl.build_clean_billing, bl.CLEAN_BILLING_SQL),
    (bl.build_document_rollup, bl.DOCUMENT_ROLLUP_SQL),
    (bl.build_net_credit_notes, bl.NET_CREDIT_NOTES_SQL),
    (bl.build_document_status, bl.DOCUMENT_STATUS_SQL),
    (bl.build_arrears_days, bl.ARREARS_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_billing_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
