"""Invented names, emails and passwords, so that testers can share the shop's data.

New values come from hashes keyed with a secret. Equal emails stay equal and different ones
different, in every table, and so do passwords; whatever the audits and the account jobs look at
(an email's form, a password's prefix and length) is kept. So the copy has the same defects
and its requests the same outcomes. Nothing is looked up or shuffled: each row is rewritten on its own.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R

#: The id column of each table that holds personal data.
PERSONAL = {"shop_users": "id", "registrations": "seq", "login_attempts": "seq"}


def _digest(secret: str, kind: str, *values: Column | str) -> Column:
    """64 hexadecimal digits that only those who know the secret can tie to the values."""
    key = F.lit(f"{secret}:{kind}:")
    inner = F.sha2(F.concat(key, F.concat_ws(":", *[R.col(v).cast("string") for v in values])), 256)
    return F.sha2(F.concat(key, inner), 256)


def _dense_text(digest: Column, length: int) -> Column:
    """``length`` characters with 14 bits of the digest each: ideographs from U+5000 to U+8FFF."""
    units = []
    for i in range(length):
        lead = F.translate(F.substring(digest, 4 * i + 1, 1), "0123456789abcdef", "5678567856785678")
        units += [lead, F.substring(digest, 4 * i + 2, 3)]
    return F.decode(F.unhex(F.concat(*units)), "UTF-16BE")


def new_email(secret: str, email: Column | str) -> Column:
    """An invented email; malformed if the old one is, NULL and '' as they are."""
    user = F.concat(F.lit("user-"), F.substring(_digest(secret, "email", email), 1, 32))
    invented = F.when(R.email_malformed(email), user).otherwise(F.concat(user, F.lit("@mail.example")))
    return F.when(R.is_blank(email), R.col(email)).otherwise(invented)


def new_password(secret: str, password: Column | str) -> Column:
    """An invented password; hashed-looking or short if the old one is, NULL and '' as they are."""
    digest, short = _digest(secret, "password", password), R.password_short(password)
    size = R.MIN_PASSWORD_LENGTH - 1
    plain = F.when(short, _dense_text(digest, size)).otherwise(F.substring(digest, 1, 32))
    hashed = F.concat(
        F.lit("$2"), F.when(short, _dense_text(digest, size - 2)).otherwise(F.substring(digest, 1, 32))
    )
    invented = F.when(R.password_unhashed(password), plain).otherwise(hashed)
    return F.when(R.is_blank(password), R.col(password)).otherwise(invented)


def _short_passwords_clash(tables: dict[str, DataFrame], secret: str) -> bool:
    """Whether two short passwords get the same new one, or one that is in use as a text."""

    def texts(*columns: str) -> DataFrame:
        found = [t.select(F.col(c).alias("text")) for t in tables.values() for c in columns if c in t.columns]
        short = F.length("text") < R.MIN_PASSWORD_LENGTH
        return reduce(DataFrame.unionByName, found).filter(short & ~R.is_blank("text")).distinct()

    new = texts("password").select(new_password(secret, "text").alias("text"))
    # Each new value counts once, and so does each old text: a second row is a clash.
    both = new.withColumn("new", F.lit(1)).unionByName(
        texts("name", "email", "password").withColumn("new", F.lit(0))
    )
    clashes = both.groupBy("text").agg(F.count("*").alias("n"), F.max("new").alias("new"))
    return not clashes.filter("n > 1 AND new = 1").isEmpty()


def anonymised(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The tables named in ``PERSONAL`` with invented values; all other columns as they are.

    The same secret and tables give the same copy. Names are invented row by row, so they do
    not even show which people share one. Short passwords leave little room for a hash, so
    they are checked for clashes, and hashed anew until there are none. The secret is part
    of the query plans; keep logs of them from those who get the copy.
    """
    key = next(k for k in (f"{secret}:{n}" for n in count()) if not _short_passwords_clash(tables, k))
    copies = {}
    for table, rows in tables.items():
        new = {"email": new_email(key, "email"), "password": new_password(key, "password")}
        if "name" in rows.columns:
            person = F.substring(_digest(key, "name", F.lit(table), PERSONAL[table]), 1, 16)
            new["name"] = F.when(R.is_blank("name"), F.col("name")).otherwise(F.concat(F.lit("Person "), person))
        copies[table] = rows.withColumns(new)
    return copies
