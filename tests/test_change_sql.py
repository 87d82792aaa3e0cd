import pytest

from ledgerline.operators import changes as C
from ledgerline.operators import orders as O
from ledgerline.plans import changes as P

from helpers import assert_same, duck, scale_dir

CASES = [
    (P.assign_ids, C.ASSIGN_IDS_SQL),
    (P.users_register, C.USERS_REGISTER_SQL),
    (P.users_register_strict, C.USERS_REGISTER_STRICT_SQL),
    (P.registration_outcomes_daily, C.REGISTRATION_OUTCOMES_DAILY_SQL),
    (P.products_create, C.PRODUCTS_CREATE_SQL),
    (P.products_create_strict, C.PRODUCTS_CREATE_STRICT_SQL),
    (P.products_replace, C.PRODUCTS_REPLACE_SQL),
    (P.products_delete, C.PRODUCTS_DELETE_SQL),
    (P.product_change_outcomes, C.PRODUCT_CHANGE_OUTCOMES_SQL),
    (P.status_change_outcomes, C.STATUS_CHANGE_OUTCOMES_SQL),
    (P.orders_set_status, C.ORDERS_SET_STATUS_SQL),
    (P.orders_set_status_strict, C.ORDERS_SET_STATUS_STRICT_SQL),
    (P.orders_total_weighted, O.ORDERS_TOTAL_WEIGHTED_SQL),
    (P.product_changes_apply, C.PRODUCT_CHANGES_APPLY_SQL),
    (P.orders_place, O.ORDERS_PLACE_SQL),
    (P.orders_place_items, O.ORDERS_PLACE_ITEMS_SQL),
    (P.stock_decrement, O.STOCK_DECREMENT_SQL),
    (P.order_request_retries, O.ORDER_REQUEST_RETRIES_SQL),
    (P.order_status_history, C.ORDER_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_matches_sql(spark, data_root, scale, job, sql):
    folder = scale_dir(data_root, scale)
    assert_same(job(spark, folder), duck(folder, sql))


def test_retries_with_many_buckets(spark, data_root):
    from ledgerline.sources.tables import read_table

    folder = scale_dir(data_root, "sf0.01")
    reqs = read_table(spark, folder, "order_requests")
    a = O.request_retries(reqs)
    b = O.request_retries(reqs, rows_per_bucket=53)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
