"""Batch changes: registrations, catalog changes and order status changes.

A batch is a DataFrame of requests with a unique ``seq`` giving arrival order,
and the result is what handling the requests one at a time in ``seq`` order
would give: one outcome per request, plus the changed table. Requests are
validated first; only valid requests compete ("the first valid registration
of an email wins", "the last valid status change wins"), so a rejected request
never reserves or overrides anything.

Winners are found with grouped aggregates (``min``/``max_by`` over ``seq``),
which combine map-side before the shuffle, so an email, product or order that
receives a large share of the requests costs no skew. The result of a group is
joined back to the requests on ``seq``, which is unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import ids as I
from ledgerline.functions import rules as R
from ledgerline.functions.prefix import exclusive_prefix_sums
from ledgerline.sources.workspace import materialize, run_dir


@dataclass(frozen=True)
class Applied:
    """The outcome of a batch: one row per request, the new table, the new counters.

    For appending changes ``added`` holds just the appended rows, which is
    what a writer stores; ``table`` is the stored table with them.
    """

    outcomes: DataFrame
    table: DataFrame
    counters: DataFrame | None = None
    added: DataFrame | None = None


def _stored_with_count(df: DataFrame, job: str) -> tuple[DataFrame, int]:
    """``df`` stored once in the shared folder, and its row count observed while writing.

    The accepted requests are counted (to size the id buckets) and numbered;
    storing them first means their validation and joins run once.
    """
    watch = Observation(f"{job}-accepted")
    stored = materialize(
        df.observe(watch, F.count(F.lit(1)).alias("rows")),
        f"{run_dir(df.sparkSession, job)}/accepted",
    )
    return stored, int(watch.get["rows"])


# ---------------------------------------------------------------- users

def registration_outcomes(
    users: DataFrame, requests: DataFrame, last_id: int, strict: bool = False
) -> DataFrame:
    """``seq, outcome, user_id`` for each registration request.

    missing_field (name, email or password NULL or empty), then with
    ``strict`` invalid_email and short_password, then duplicate_email when the
    exact email is stored or was accepted earlier in the batch, else ok. The
    k-th ok request gets ``last_id + k``.
    """
    missing = R.is_blank("name") | R.is_blank("email") | R.is_blank("password")
    reason = F.when(missing, F.lit("missing_field"))
    if strict:
        reason = reason.when(~F.col("email").like("%@%.%"), F.lit("invalid_email")).when(
            R.password_short("password"), F.lit("short_password")
        )
    checked = requests.select("seq", "email", reason.alias("_rejected"))
    firsts = (
        checked.filter(F.col("_rejected").isNull())
        .groupBy("email")
        .agg(F.min("seq").alias("seq"))
    )
    stored = users.select("email").filter(F.col("email").isNotNull())
    accepted, n_ok = _stored_with_count(
        firsts.join(stored, "email", "left_anti").select("seq"), "registrations"
    )
    numbered = I.assign_dense_ids(accepted, ["seq"], last_id, "user_id", n_rows=n_ok)
    return checked.join(numbered, "seq", "left").select(
        "seq",
        F.coalesce(
            F.col("_rejected"),
            F.when(F.col("user_id").isNotNull(), F.lit("ok")).otherwise(F.lit("duplicate_email")),
        ).alias("outcome"),
        "user_id",
    )


def register_users(
    users: DataFrame,
    requests: DataFrame,
    counters: DataFrame,
    strict: bool = False,
) -> Applied:
    """Apply a registration batch: outcomes, users with new accounts, advanced counter.

    The outcomes are computed once and stored in the shared folder; the new
    accounts and the counter are derived from the stored outcomes.
    """
    last_id, watch = I.counter_value(counters, "users"), Observation("registered")
    outcomes = materialize(
        registration_outcomes(users, requests, last_id, strict).observe(
            watch, F.count_if(F.col("outcome") == "ok").alias("rows")
        ),
        f"{run_dir(requests.sparkSession, 'registrations')}/outcomes",
    )
    accepted = outcomes.filter(F.col("outcome") == "ok")
    new_rows = accepted.join(requests, "seq").select(
        F.col("user_id").alias("id"),
        "name",
        "email",
        "password",
        F.lit("customer").alias("role"),
        F.col("received_at").alias("created_at"),
    )
    return Applied(
        outcomes=outcomes,
        table=users.unionByName(new_rows),
        counters=I.advance_counter(counters, "users", last_id + watch.get["rows"]),
        added=new_rows,
    )


def daily_outcome_counts(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests per UTC calendar day of arrival and outcome."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return (
        outcomes.join(requests.select("seq", "received_at"), "seq")
        .groupBy(day.alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- products

def product_creation_outcomes(
    requests: DataFrame, last_id: int, strict: bool = False
) -> DataFrame:
    """``seq, outcome, product_id`` for each create request.

    missing_field when the name is NULL or empty or the body had no price;
    with ``strict`` also invalid_price unless price > 0 and invalid_stock
    unless stock >= 0 (NULL fails both). The k-th ok request gets
    ``last_id + k``.
    """
    reason = F.when(
        R.is_blank("name") | ~F.coalesce(F.col("has_price"), F.lit(False)), F.lit("missing_field")
    )
    if strict:
        reason = reason.when(
            ~F.coalesce(F.col("price") > 0, F.lit(False)), F.lit("invalid_price")
        ).when(~F.coalesce(F.col("stock") >= 0, F.lit(False)), F.lit("invalid_stock"))
    checked = requests.select("seq", reason.alias("_rejected"))
    accepted, n_ok = _stored_with_count(
        checked.filter(F.col("_rejected").isNull()).select("seq"), "product_creations"
    )
    numbered = I.assign_dense_ids(accepted, ["seq"], last_id, "product_id", n_rows=n_ok)
    return checked.join(numbered, "seq", "left").select(
        "seq", F.coalesce("_rejected", F.lit("ok")).alias("outcome"), "product_id"
    )


def new_product_rows(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalog rows of the accepted create requests."""
    return (
        outcomes.filter(F.col("outcome") == "ok")
        .join(requests, "seq")
        .select(
            F.col("product_id").alias("id"),
            "name",
            F.coalesce("description", F.lit("")).alias("description"),
            "price",
            "stock",
            F.coalesce("category", F.lit("")).alias("category"),
            F.col("received_at").alias("created_at"),
        )
    )


def create_products(
    products: DataFrame, requests: DataFrame, counters: DataFrame, strict: bool = False
) -> Applied:
    """Apply create requests: outcomes, catalog with new products, advanced counter."""
    creates = requests.filter(F.col("action") == "create")
    last_id = I.counter_value(counters, "products")
    outcomes = materialize(
        product_creation_outcomes(creates, last_id, strict),
        f"{run_dir(requests.sparkSession, 'product_creations')}/outcomes",
    )
    n_ok = outcomes.filter(F.col("outcome") == "ok").count()
    added = new_product_rows(outcomes, creates)
    return Applied(
        outcomes=outcomes,
        table=products.unionByName(added),
        counters=I.advance_counter(counters, "products", last_id + n_ok),
        added=added,
    )


def _targets(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(F.col("action") == action).withColumn("product_id", R.parse_id("raw_id"))


def replace_products(products: DataFrame, requests: DataFrame) -> Applied:
    """Whole-record replacements, last request per product winning, not validated.

    Name, price and stock take the request's values, NULL included;
    description and category take them with NULL as ''. id and created_at are
    kept. A request for an unknown id changes nothing and is ``not_found``.
    """
    reps = _targets(requests, "replace")
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_hit"))
    outcomes = reps.join(ids, "product_id", "left").select(
        "seq",
        "product_id",
        F.when(F.col("_hit"), F.lit("ok")).otherwise(F.lit("not_found")).alias("outcome"),
    )
    body = F.struct(
        F.col("name").alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.col("price").alias("price"),
        F.col("stock").alias("stock"),
        F.coalesce("category", F.lit("")).alias("category"),
    )
    winners = (
        reps.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by(body, F.col("seq")).alias("_new"))
    )
    hit = F.col("_new").isNotNull()
    table = products.join(winners, products["id"] == winners["product_id"], "left").select(
        "id",
        *[
            F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("name", "description", "price", "stock", "category")
        ],
        "created_at",
    )
    return Applied(outcomes=outcomes, table=table)


def delete_products(products: DataFrame, requests: DataFrame) -> Applied:
    """Remove the listed products; every request is ok (idempotent), no cascade."""
    dels = _targets(requests, "delete")
    gone = dels.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull())
    return Applied(
        outcomes=dels.select("seq", "product_id", F.lit("ok").alias("outcome")),
        table=products.join(gone, "id", "left_anti"),
    )


def product_change_outcomes(products: DataFrame, requests: DataFrame) -> DataFrame:
    """``seq, action, product_id, outcome`` for the replace and delete requests."""
    reps = replace_products(products, requests).outcomes.withColumn("action", F.lit("replace"))
    dels = delete_products(products, requests).outcomes.withColumn("action", F.lit("delete"))
    return reps.unionByName(dels).select("seq", "action", "product_id", "outcome")


# ---------------------------------------------------------------- order status

def status_outcomes(orders: DataFrame, changes: DataFrame, strict: bool = False) -> DataFrame:
    """``seq, order_id, outcome, status`` for each status change request.

    missing_field for a NULL or empty status (white space counts as a
    status), with ``strict`` invalid_status for anything but the five allowed
    spellings, then not_found when no order has the parsed id, else ok.
    """
    parsed = changes.withColumn("order_id", R.parse_id("raw_id"))
    ids = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_hit"))
    outcome = F.when(R.is_blank("status"), F.lit("missing_field"))
    if strict:
        outcome = outcome.when(~R.status_allowed("status"), F.lit("invalid_status"))
    outcome = outcome.when(F.col("_hit").isNull(), F.lit("not_found")).otherwise(F.lit("ok"))
    return parsed.join(ids, "order_id", "left").select(
        "seq", "order_id", outcome.alias("outcome"), "status"
    )


def status_history(
    orders: DataFrame, changes: DataFrame, rows_per_bucket: int = I.ROWS_PER_BUCKET
) -> DataFrame:
    """Each accepted status change with its step in the order's history and the status before it.

    Steps and previous statuses are running values over buckets of seq, so an
    order with very many changes is never sorted in one task.
    """
    accepted = (
        status_outcomes(orders, changes)
        .filter(F.col("outcome") == "ok")
        .select(
            "seq",
            "order_id",
            F.lit(1).cast("bigint").alias("_one"),
            F.struct("seq", "status").alias("_change"),
        )
    )
    edges = I.bucket_edges(accepted, "seq", rows_per_bucket=rows_per_bucket)
    placed = I.bucketize(accepted, "seq", edges)
    whole = not edges
    counted = exclusive_prefix_sums(
        placed, "order_id", "seq", {"_before": "_one"}, single_bucket=whole
    )
    chained = exclusive_prefix_sums(
        counted, "order_id", "seq", {"_last": "_change"}, single_bucket=whole, how="max"
    )
    stored = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_stored"))
    return (
        chained.join(stored, "order_id")
        .join(changes.select("seq", "received_at"), "seq")
        .select(
            "seq",
            "order_id",
            (F.col("_before") + 1).alias("step"),
            F.when(F.col("_last").isNull(), F.col("_stored"))
            .otherwise(F.col("_last.status"))
            .alias("previous_status"),
            F.col("_change.status").alias("status"),
            F.col("received_at").alias("changed_at"),
        )
    )


def latest_statuses(outcomes: DataFrame) -> DataFrame:
    """Per order, the status of its accepted change with the highest seq."""
    return (
        outcomes.filter(F.col("outcome") == "ok")
        .groupBy("order_id")
        .agg(F.max_by("status", "seq").alias("_new_status"))
    )


def merge_statuses(orders: DataFrame, latest: DataFrame) -> DataFrame:
    return orders.join(latest, orders["id"] == latest["order_id"], "left").select(
        "id",
        "user_id",
        "total",
        F.when(F.col("order_id").isNotNull(), F.col("_new_status"))
        .otherwise(F.col("status"))
        .alias("status"),
        "created_at",
    )


def set_statuses(orders: DataFrame, changes: DataFrame, strict: bool = False) -> Applied:
    """Apply status changes: the last accepted change per order wins."""
    outcomes = status_outcomes(orders, changes, strict)
    return Applied(
        outcomes=outcomes.select("seq", "order_id", "outcome"),
        table=merge_statuses(orders, latest_statuses(outcomes)),
    )


# ---------------------------------------------------------------- whole product log

_MIN_SEQ = -(2**63)


def apply_product_log(products: DataFrame, changes: DataFrame, counters: DataFrame) -> Applied:
    """Replay creates, replacements and deletes interleaved in seq order.

    Ids are never reused (new ids come after the counter), so each product
    id has one birth: the start for stored products, the create's seq for new
    ones. A product survives unless a delete of its id comes after its birth;
    its fields are those of the replacement with the highest seq, when that
    comes after its birth (a replacement before a product exists changes
    nothing). Deletes and replacements are first reduced to one row per id, so
    a product that receives many requests costs no skew.
    """
    creates = changes.filter(F.col("action") == "create")
    last_id = I.counter_value(counters, "products")
    outcomes = materialize(
        product_creation_outcomes(creates, last_id),
        f"{run_dir(changes.sparkSession, 'product_log')}/creations",
    )
    born = (
        outcomes.filter(F.col("outcome") == "ok")
        .join(creates, "seq")
        .select(
            F.col("product_id").alias("id"),
            "name",
            F.coalesce("description", F.lit("")).alias("description"),
            "price",
            "stock",
            F.coalesce("category", F.lit("")).alias("category"),
            F.col("received_at").alias("created_at"),
            F.col("seq").alias("_birth"),
        )
    )
    catalog = products.withColumn("_birth", F.lit(_MIN_SEQ).cast("bigint")).unionByName(born)
    deletes = (
        _targets(changes, "delete")
        .filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.max("seq").alias("_last_delete"))
    )
    body = F.struct(
        F.col("name").alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.col("price").alias("price"),
        F.col("stock").alias("stock"),
        F.coalesce("category", F.lit("")).alias("category"),
    )
    replaces = (
        _targets(changes, "replace")
        .filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.max_by(body, "seq").alias("_new"), F.max("seq").alias("_last_replace"))
    )
    survivors = catalog.join(deletes, "id", "left").filter(
        F.col("_last_delete").isNull() | (F.col("_last_delete") < F.col("_birth"))
    )
    replaced = survivors.join(replaces, "id", "left")
    hit = F.col("_last_replace").isNotNull() & (F.col("_last_replace") > F.col("_birth"))
    table = replaced.select(
        "id",
        *[
            F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("name", "description", "price", "stock", "category")
        ],
        "created_at",
    )
    n_ok = outcomes.filter(F.col("outcome") == "ok").count()
    return Applied(
        outcomes=outcomes,
        table=table,
        counters=I.advance_counter(counters, "products", last_id + n_ok),
    )


# ------------------------------------------------ SQL statements of the same results

def _parsed(column: str = "raw_id") -> str:
    return f"TRY_CAST(regexp_extract({column}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT)"


def _counter(table: str) -> str:
    return f"(SELECT coalesce(max(last_id), 0) FROM id_counters WHERE table_name = '{table}')"


_BLANK_REGISTRATION = (
    "name IS NULL OR name = '' OR email IS NULL OR email = '' OR password IS NULL OR password = ''"
)


def _registration_sql(strict: bool) -> str:
    extra = (
        "WHEN email NOT LIKE '%@%.%' THEN 'invalid_email' "
        "WHEN length(password) < 8 THEN 'short_password' "
        if strict
        else ""
    )
    return f"""
WITH r AS (
  SELECT seq, email,
         CASE WHEN {_BLANK_REGISTRATION} THEN 'missing_field' {extra}END AS rejected
  FROM registrations),
firsts AS (SELECT email, min(seq) AS seq FROM r WHERE rejected IS NULL GROUP BY email),
accepted AS (SELECT f.seq FROM firsts f
             WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.email = f.email)),
numbered AS (SELECT seq, {_counter('users')} + row_number() OVER (ORDER BY seq) AS user_id
             FROM accepted)
SELECT r.seq,
       coalesce(r.rejected, CASE WHEN n.user_id IS NOT NULL THEN 'ok' ELSE 'duplicate_email' END)
         AS outcome,
       CAST(n.user_id AS BIGINT) AS user_id
FROM r LEFT JOIN numbered n ON n.seq = r.seq
"""


USERS_REGISTER_SQL = _registration_sql(False)
USERS_REGISTER_STRICT_SQL = _registration_sql(True)

REGISTRATION_OUTCOMES_DAILY_SQL = f"""
WITH o AS ({USERS_REGISTER_SQL})
SELECT CAST(timezone('UTC', g.received_at) AS DATE) AS day, o.outcome, count(*) AS n
FROM o JOIN registrations g ON g.seq = o.seq
GROUP BY 1, 2
"""

ASSIGN_IDS_SQL = f"""
SELECT seq, CAST({_counter('users')} + row_number() OVER (ORDER BY seq) AS BIGINT) AS id
FROM registrations
"""


def _creation_sql(strict: bool) -> str:
    extra = (
        "WHEN NOT coalesce(price > 0, false) THEN 'invalid_price' "
        "WHEN NOT coalesce(stock >= 0, false) THEN 'invalid_stock' "
        if strict
        else ""
    )
    return f"""
WITH r AS (
  SELECT seq,
         CASE WHEN name IS NULL OR name = '' OR NOT coalesce(has_price, false)
              THEN 'missing_field' {extra}END AS rejected
  FROM product_changes WHERE action = 'create'),
n AS (SELECT seq, {_counter('products')} + row_number() OVER (ORDER BY seq) AS product_id
      FROM r WHERE rejected IS NULL)
SELECT r.seq, coalesce(r.rejected, 'ok') AS outcome, CAST(n.product_id AS BIGINT) AS product_id
FROM r LEFT JOIN n ON n.seq = r.seq
"""


PRODUCTS_CREATE_SQL = _creation_sql(False)
PRODUCTS_CREATE_STRICT_SQL = _creation_sql(True)

PRODUCTS_REPLACE_SQL = f"""
WITH r AS (
  SELECT {_parsed()} AS id, seq, name, coalesce(description, '') AS description, price, stock,
         coalesce(category, '') AS category
  FROM product_changes WHERE action = 'replace'),
w AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                     FROM r WHERE id IS NOT NULL) WHERE rn = 1)
SELECT p.id,
       CASE WHEN w.id IS NOT NULL THEN w.name ELSE p.name END AS name,
       CASE WHEN w.id IS NOT NULL THEN w.description ELSE p.description END AS description,
       CASE WHEN w.id IS NOT NULL THEN w.price ELSE p.price END AS price,
       CASE WHEN w.id IS NOT NULL THEN w.stock ELSE p.stock END AS stock,
       CASE WHEN w.id IS NOT NULL THEN w.category ELSE p.category END AS category,
       p.created_at
FROM shop_products p LEFT JOIN w ON w.id = p.id
"""

PRODUCTS_DELETE_SQL = f"""
SELECT id, name, description, price, stock, category, created_at FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM product_changes c
                  WHERE c.action = 'delete' AND {_parsed('c.raw_id')} = p.id)
"""

PRODUCT_CHANGE_OUTCOMES_SQL = f"""
WITH c AS (SELECT seq, action, {_parsed()} AS product_id FROM product_changes
           WHERE action IN ('replace', 'delete'))
SELECT seq, action, product_id,
       CASE WHEN action = 'delete' THEN 'ok'
            WHEN EXISTS (SELECT 1 FROM shop_products p WHERE p.id = c.product_id) THEN 'ok'
            ELSE 'not_found' END AS outcome
FROM c
"""

STATUS_CHANGE_OUTCOMES_SQL = f"""
WITH s AS (SELECT seq, status, {_parsed()} AS order_id FROM status_changes)
SELECT seq, order_id,
       CASE WHEN status IS NULL OR status = '' THEN 'missing_field'
            WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = s.order_id) THEN 'not_found'
            ELSE 'ok' END AS outcome
FROM s
"""


ORDER_STATUS_HISTORY_SQL = f"""
WITH s AS (SELECT seq, status, received_at, {_parsed()} AS order_id FROM status_changes)
SELECT s.seq, s.order_id, row_number() OVER w AS step,
       CASE WHEN row_number() OVER w = 1 THEN o.status ELSE lag(s.status) OVER w END AS previous_status,
       s.status, s.received_at AS changed_at
FROM s JOIN shop_orders o ON o.id = s.order_id
WHERE s.status IS NOT NULL AND s.status <> ''
WINDOW w AS (PARTITION BY s.order_id ORDER BY s.seq)
"""


def _set_status_sql(strict: bool) -> str:
    allowed = (
        "AND status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')"
        if strict
        else ""
    )
    return f"""
WITH s AS (SELECT seq, status, {_parsed()} AS order_id FROM status_changes),
v AS (SELECT * FROM s WHERE status IS NOT NULL AND status <> '' {allowed}
        AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = s.order_id)),
w AS (SELECT order_id, arg_max(status, seq) AS new_status FROM v GROUP BY order_id)
SELECT o.id, o.user_id, o.total,
       CASE WHEN w.order_id IS NOT NULL THEN w.new_status ELSE o.status END AS status,
       o.created_at
FROM shop_orders o LEFT JOIN w ON w.order_id = o.id
"""


ORDERS_SET_STATUS_SQL = _set_status_sql(False)
ORDERS_SET_STATUS_STRICT_SQL = _set_status_sql(True)

PRODUCT_CHANGES_APPLY_SQL = f"""
WITH creates AS (
  SELECT seq, name, coalesce(description, '') AS description, price, stock,
         coalesce(category, '') AS category, received_at
  FROM product_changes
  WHERE action = 'create' AND name IS NOT NULL AND name <> '' AND coalesce(has_price, false)),
born AS (
  SELECT {_counter('products')} + row_number() OVER (ORDER BY seq) AS id, name, description, price,
         stock, category, received_at AS created_at, seq AS birth
  FROM creates),
catalog AS (
  SELECT id, name, description, price, stock, category, created_at,
         CAST(-9223372036854775808 AS BIGINT) AS birth
  FROM shop_products
  UNION ALL SELECT * FROM born),
dels AS (
  SELECT {_parsed()} AS id, max(seq) AS last_delete FROM product_changes
  WHERE action = 'delete' GROUP BY 1),
reps AS (
  SELECT * FROM (
    SELECT {_parsed()} AS id, seq, name, coalesce(description, '') AS description, price, stock,
           coalesce(category, '') AS category,
           row_number() OVER (PARTITION BY {_parsed()} ORDER BY seq DESC) AS rn
    FROM product_changes WHERE action = 'replace')
  WHERE rn = 1 AND id IS NOT NULL)
SELECT CAST(k.id AS BIGINT) AS id,
       CASE WHEN r.seq > k.birth THEN r.name ELSE k.name END AS name,
       CASE WHEN r.seq > k.birth THEN r.description ELSE k.description END AS description,
       CASE WHEN r.seq > k.birth THEN r.price ELSE k.price END AS price,
       CASE WHEN r.seq > k.birth THEN r.stock ELSE k.stock END AS stock,
       CASE WHEN r.seq > k.birth THEN r.category ELSE k.category END AS category,
       k.created_at
FROM catalog k
LEFT JOIN dels d ON d.id = k.id
LEFT JOIN reps r ON r.id = k.id
WHERE d.last_delete IS NULL OR d.last_delete < k.birth
"""
