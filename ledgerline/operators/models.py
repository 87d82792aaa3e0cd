"""Learned scores over the shop tables, trained and applied with Spark ML.

* Cancellation risk: each order is described by its own lines only (count,
  quantities, value, distinct products, unit prices), aggregated per order
  with one shuffle; a gradient-boosted tree model is trained on orders with a
  valid status and scores every order.
* Category suggestion: product name and description are tokenised and
  weighted (TF-IDF over hashed terms) and a multinomial logistic regression,
  trained on products with a known category, suggests one for the rest.

Training and scoring both run as distributed Spark ML stages; nothing is
collected to the driver but the fitted model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.sources.workspace import materialize, run_dir

ORDER_FEATURES = (
    "n_lines",
    "log_units",
    "log_max_qty",
    "n_products",
    "log_value",
    "bad_qty_share",
    "log_mean_price",
)


def _log_pos(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``id, user_id, status`` plus the line features of every order (0 with no lines)."""
    qty = F.col("quantity")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(qty > 0, qty)).alias("_units"),
        F.max(qty).alias("_max_qty"),
        F.countDistinct("product_id").alias("_products"),
        F.sum(F.when(qty > 0, R.line_amount(qty, "unit_price"))).alias("_value"),
        F.avg(R.flag(qty.isNull() | (qty <= 0))).alias("_bad"),
        F.avg("unit_price").alias("_price"),
    )
    joined = orders.select("id", "user_id", "status").join(
        per_order, orders["id"] == per_order["order_id"], "left"
    )
    return joined.select(
        "id",
        "user_id",
        "status",
        F.coalesce("_n", F.lit(0)).cast("double").alias("n_lines"),
        _log_pos(F.col("_units")).alias("log_units"),
        _log_pos(F.col("_max_qty")).alias("log_max_qty"),
        F.coalesce("_products", F.lit(0)).cast("double").alias("n_products"),
        _log_pos(F.col("_value")).alias("log_value"),
        F.coalesce("_bad", F.lit(0.0)).cast("double").alias("bad_qty_share"),
        _log_pos(F.col("_price")).alias("log_mean_price"),
    )


def holdout(id_col: str = "id", every: int = 5) -> Column:
    """Rows kept out of training to measure quality: ids divisible by ``every``."""
    return (F.col(id_col) % every) == 0


def cancellation_scores(orders: DataFrame, items: DataFrame, seed: int = 7) -> DataFrame:
    """``id, score``: estimated probability that each order ends up cancelled.

    The features are stored once in the shared folder: boosting reads its
    training set once per tree, and scoring reads it again.
    """
    feats = materialize(
        order_features(orders, items), f"{run_dir(orders.sparkSession, 'cancellation_model')}/features"
    )
    labelled = feats.filter(R.status_allowed("status")).withColumn(
        "label", R.flag(F.col("status") == "cancelled").cast("double")
    )
    train = labelled.filter(~holdout())
    assembler = VectorAssembler(inputCols=list(ORDER_FEATURES), outputCol="features")
    gbt = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.1, seed=seed, featuresCol="features")
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(feats)
    return scored.select("id", vector_to_array("probability")[1].alias("score"))


def auc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve, computed from score ranks (ties averaged)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC"
    ).evaluate(scored)


# A category is known when at least this share of products carry it (normalised).
KNOWN_SHARE = 0.01


def normalised_category() -> Column:
    return F.lower(F.regexp_replace("category", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def known_categories(products: DataFrame, share: float = KNOWN_SHARE) -> DataFrame:
    """Normalised categories carried by at least ``share`` of all products."""
    total = products.count()
    return (
        products.select(normalised_category().alias("cat"))
        .filter(F.col("cat").isNotNull() & (F.col("cat") != ""))
        .groupBy("cat")
        .count()
        .filter(F.col("count") >= F.lit(share * total))
        .select("cat")
    )


def category_suggestions(products: DataFrame, seed: int = 7) -> DataFrame:
    """``id, suggested`` for products with a missing or unknown category, and for
    the held-out known products (to measure quality)."""
    known = known_categories(products).withColumn("_known", F.lit(True))
    # At most 1 / KNOWN_SHARE categories can be known, so the broadcast side is bounded.
    labelled = materialize(
        products.select(
            "id",
            F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit(""))).alias("text"),
            normalised_category().alias("cat"),
        ).join(F.broadcast(known), "cat", "left"),
        f"{run_dir(products.sparkSession, 'category_model')}/labelled",
    )
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    train = labelled.filter(is_known & ~holdout())
    indexer = StringIndexer(inputCol="cat", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(maxIter=30, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[indexer, tokens, tf, idf, lr]).fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="suggested", labels=labels)
    wanted = labelled.filter(~is_known | holdout())
    return to_label.transform(model.transform(wanted)).select("id", "suggested")
