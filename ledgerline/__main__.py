"""Run one job from the command line.

    python -m ledgerline audits.audit_order_totals /data/shop [--out /data/reports/totals] [--show 20]

The job is named ``<module>.<function>`` under ``ledgerline.plans`` (or
``streaming.jobs.<function>``). Its result is shown, or written as Parquet
to ``--out`` when given. Session settings come from ``spark-submit`` or the
environment; the session time zone is set to UTC and the Spark web UI is
turned off (a batch job has no use for it).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "ledgerline." + (module if module.startswith("streaming") else f"plans.{module}")
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline")
    parser.add_argument("job", help="for example audits.audit_order_totals")
    parser.add_argument("folder", help="folder holding the shop's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
