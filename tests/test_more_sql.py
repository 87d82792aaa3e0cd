import pytest

from ledgerline.operators.accounts import USERS_MERGE_DUPLICATES_SQL
from ledgerline.operators.exposures import BUG_EXPOSURES_SQL
from ledgerline.operators.recommendations import PRODUCTS_BOUGHT_TOGETHER_SQL
from ledgerline.plans import changes as C
from ledgerline.plans import nightly as N
from ledgerline.plans import reads as R
from ledgerline.streaming import jobs as J

from helpers import assert_same, duck, scale_dir

CASES = [
    (C.users_merge_duplicates, USERS_MERGE_DUPLICATES_SQL),
    (R.products_bought_together, PRODUCTS_BOUGHT_TOGETHER_SQL),
    (N.bug_exposures, BUG_EXPOSURES_SQL),
    (N.audit_run_all, N.AUDIT_RUN_ALL_SQL),
    (R.tables_export, R.TABLES_EXPORT_SQL),
    (J.registrations_stream, J.REGISTRATIONS_STREAM_SQL),
    (J.orders_place_stream, J.ORDERS_PLACE_STREAM_SQL),
    (J.status_changes_stream, J.STATUS_CHANGES_STREAM_SQL),
    (J.invalid_status_alerts, J.INVALID_STATUS_ALERTS_SQL),
    (J.order_requests_hourly, J.ORDER_REQUESTS_HOURLY_SQL),
    (J.login_failure_bursts, J.LOGIN_FAILURE_BURSTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = scale_dir(data_root, scale)
    assert_same(job(spark, folder), duck(folder, sql))
