import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quarantine import QUARANTINE_SQL
from ledgerline.plans import audits as PA
from ledgerline.plans import nightly as N
from ledgerline.sources.tables import read_shop

from helpers import assert_same, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_matches_sql(spark, data_root, scale):
    folder = scale_dir(data_root, scale)
    assert_same(N.quarantine_invalid_records(spark, folder), duck(folder, QUARANTINE_SQL))


def test_quarantine_clean_rows_break_nothing(spark, small):
    from ledgerline.operators.quarantine import split_invalid

    shop = read_shop(spark, small)
    split = split_invalid(shop.users, shop.products, shop.orders, shop.items)
    flagged = {(r.table_name, r.id) for r in split.findings.collect()}
    for name, df in split.clean.items():
        assert not any((name, r.id) in flagged for r in df.select("id").collect())
    assert split.clean["users"].count() + len({i for t, i in flagged if t == "users"}) == shop.users.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_all_counts(spark, data_root, scale, tmp_path):
    folder = scale_dir(data_root, scale)
    got = {r.audit_name: r.violations for r in N.audit_run_all(spark, folder).collect()}
    assert list(got) == list(N.ROW_AUDITS) or sorted(got) == sorted(N.ROW_AUDITS)
    for name in N.ROW_AUDITS:
        assert got[name] == getattr(PA, f"audit_{name}")(spark, folder).count(), name


def test_rerun_replaces_outputs(spark, small, tmp_path):
    shop = read_shop(spark, small)
    target = str(tmp_path / "audits")
    N.run_all_audits(spark, shop, target)
    first = N.read_audit_output(spark, target, "invalid_emails").select("run_at").first()[0]
    N.run_all_audits(spark, shop, target)
    runs = {r[0] for r in N.read_audit_output(spark, target, "order_totals").select("run_at").collect()}
    assert len(runs) == 1 and first not in runs
    report = N.latest_report(spark, target).collect()
    assert len(report) == len(N.ROW_AUDITS)
    assert {r.run_at for r in report} == runs


def test_stopped_rerun_keeps_the_report(spark, small, tmp_path, monkeypatch):
    shop = read_shop(spark, small)
    target = str(tmp_path)
    before = N.run_all_audits(spark, shop, target).collect()
    frames = N.audit_frames(shop)
    failing = F.raise_error(F.lit("stopped")).cast("string")
    frames["health_summary"] = frames["health_summary"].withColumn("stop", failing)
    monkeypatch.setattr(N, "audit_frames", lambda _: frames)
    with pytest.raises(Exception, match="stopped"):
        N.run_all_audits(spark, shop, target)
    assert sorted(N.latest_report(spark, target).collect()) == sorted(before)
