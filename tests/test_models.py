import pytest
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.operators import models as ML
from ledgerline.plans import models as P
from ledgerline.sources.tables import read_shop

from helpers import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_cancellation_heldout_auc(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    shop = read_shop(spark, folder)
    scores = P.order_cancellation_model(spark, folder)
    assert scores.count() == shop.orders.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    held = (
        shop.orders.filter(R.status_allowed("status") & ((F.col("id") % 5) == 0))
        .select("id", R.flag(F.col("status") == "cancelled").cast("double").alias("label"))
        .join(scores, "id")
    )
    assert ML.auc(held) >= 0.65


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_category_heldout_accuracy(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    products = read_shop(spark, folder).products
    got = P.product_category_model(spark, folder)
    known = {r.cat for r in ML.known_categories(products).collect()}
    rows = {r.id: r for r in products.collect()}
    suggested = {r.id: r.suggested for r in got.collect()}
    held = [i for i, r in rows.items() if i % 5 == 0 and r.category is not None and r.category.strip().lower() in known]
    unknown = [i for i, r in rows.items() if r.category is None or r.category.strip().lower() not in known]
    assert set(suggested) == set(held) | set(unknown)
    assert all(s in known for s in suggested.values())
    hits = sum(suggested[i] == rows[i].category.strip().lower() for i in held)
    assert hits >= 0.85 * len(held)
