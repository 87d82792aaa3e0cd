"""Column expressions for the shop's rules, defined once and shared.

The audits, the strict change operators and the quarantine job all use these,
so a rule means the same thing everywhere. All are built-in Spark
expressions: they stay in whole-stage code generation and, where the rule is a
plain comparison, reach the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five order statuses the shop documents, spelt exactly.
ALLOWED_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Minimum password length, in Unicode code points.
MIN_PASSWORD_LENGTH = 8

# Money is compared and summed exactly at four decimal places.
MONEY_TYPE = "decimal(28,4)"

# Sums of line amounts that keep prices of up to six decimals.
AMOUNT_TYPE = "decimal(30,6)"

# Leading white space, an optional sign and the digits after it: how the shop
# reads an id typed in a URL ("12abc" is 12, "12.9" is 12, "abc" is no id).
_LENIENT_ID = r"^[\s\p{Z}\x{FEFF}]*([+-]?[0-9]+)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A price or total at four decimals; NULL when it does not fit."""
    return col(c).try_cast(MONEY_TYPE)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity * unit_price, exact; NULL when either factor is NULL."""
    return col(quantity) * money(unit_price)


def line_subtotal(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity * unit_price of one line as a double, unrounded."""
    return col(quantity).cast("double") * col(unit_price)


def total_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """The sum of quantity * unit_price over lines, the same in any order of the lines."""
    return F.sum(col(quantity) * col(unit_price).try_cast(AMOUNT_TYPE))


def to_double(c: Column) -> Column:
    return c.cast("double")


def parse_id(raw: Column | str) -> Column:
    """The id a typed key stands for, or NULL when it has no digits."""
    return F.regexp_extract(col(raw), _LENIENT_ID, 1).try_cast("bigint")


def is_blank(c: Column | str) -> Column:
    """A required text field is missing: NULL or empty (no trimming)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def email_malformed(email: Column | str) -> Column:
    """A non-NULL email without an '@' followed somewhere later by a '.'."""
    e = col(email)
    return e.isNotNull() & ~e.like("%@%.%")


def password_unhashed(password: Column | str) -> Column:
    """A non-NULL password that is not a bcrypt-style hash (prefix '$2')."""
    p = col(password)
    return p.isNotNull() & ~p.startswith("$2")


def password_short(password: Column | str, min_length: int = MIN_PASSWORD_LENGTH) -> Column:
    """A non-NULL password shorter than ``min_length`` code points."""
    p = col(password)
    return p.isNotNull() & (F.length(p) < F.lit(min_length))


def price_nonpositive(price: Column | str) -> Column:
    return col(price) <= F.lit(0)


def stock_invalid(stock: Column | str) -> Column:
    """Negative or missing stock; zero is valid."""
    s = col(stock)
    return s.isNull() | (s < F.lit(0))


def status_allowed(status: Column | str) -> Column:
    return col(status).isin(*ALLOWED_STATUSES)


def status_invalid(status: Column | str) -> Column:
    """A non-NULL status that is not exactly one of the allowed five."""
    s = col(status)
    return s.isNotNull() & ~status_allowed(s)


def flag(c: Column) -> Column:
    """1 when the predicate holds, else 0 (NULL counts as not holding)."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def size_or_zero(arr: Column | str) -> Column:
    """Number of elements of an array, 0 when the array is NULL.

    Written out rather than ``coalesce(size(...), 0)`` because with ANSI mode
    off Spark's ``size`` of NULL is -1, not NULL.
    """
    a = col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
