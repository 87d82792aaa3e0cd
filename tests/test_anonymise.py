"""Invented personal data: the same defects and outcomes, and nothing of the old values."""

import pytest
from ledgerline.operators.anonymise import anonymised
from ledgerline.operators.reads import users_match_credentials
from ledgerline.sources.tables import read_table

KINDS = ("name", "email", "password")


def texts(tables, *kinds):
    return [r[0] for t in tables.values() for k in kinds if k in t.columns for r in t.select(k).collect()]


def test_short_passwords_and_secrets(spark):
    """Passwords made up for the test, among them one that the first copy invents."""
    schema = "id bigint, name string, email string, password string"
    passwords = ["$2", "$2a", "$2abcd", "a", "é", "$", "seven77", "eight888", "$2345678", "", None, " "]
    users = lambda name: {"shop_users": spark.createDataFrame([(i, name, "a@b", p) for i, p in enumerate(passwords)], schema)}
    copy = lambda tables, secret: anonymised(tables, secret)["shop_users"].orderBy("id").collect()
    first = copy(users("n"), "one")
    for old, new in zip(passwords, first):
        assert (new.password == old) if not old else new.password != old
        if old:
            assert new.password.startswith("$2") == old.startswith("$2")
            assert (len(new.password) < 8) == (len(old) < 8)
    assert len({r.password for r in first}) == len(passwords)
    assert len({r.name for r in first}) == len(passwords) and "." not in first[0].email
    assert copy(users("n"), "one") == first
    assert not {r.password for r in copy(users("n"), "two")} & {r.password for r in first} - {None, ""}
    taken = first[3].password
    assert taken not in {r.password for r in copy(users(taken), "one")}
