"""Sinks: writing shop tables and documents, and exporting a whole shop.

JSON is written with explicit nulls (``ignoreNullFields=false``) and
microsecond timestamps, so a read with the same schema gives back every row
exactly. Parquet keeps types natively.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import schema as S
from ledgerline.sources.tables import Shop

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Export name of each table, in the order written; the counters come last so
# that a reader who sees them knows every table before them is in place.
EXPORT_ORDER = ("users", "products", "orders", "order_items", "counters")
_MANIFEST = "_manifest"


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gzipped JSON Lines with every NULL field present and full timestamp precision.

    Field names repeat in every row, so the files are a fraction of the plain text.
    """
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("compression", "gzip")
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


TABLE_SCHEMAS = {
    "users": S.USERS,
    "products": S.PRODUCTS,
    "orders": S.ORDERS,
    "order_items": S.ORDER_ITEMS,
    "counters": S.COUNTERS,
}


def _frames(shop: Shop) -> dict[str, DataFrame]:
    return {
        "users": shop.users,
        "products": shop.products,
        "orders": shop.orders,
        "order_items": shop.items,
        "counters": shop.counters,
    }


def read_export(spark: SparkSession, target: str, fmt: str = "json") -> dict[str, DataFrame]:
    """The tables of a complete export in ``target``; raises if it is not complete."""
    spark.read.json(f"{target}/{_MANIFEST}").count()
    out = {}
    for name, schema in TABLE_SCHEMAS.items():
        path = f"{target}/{name}"
        out[name] = read_json(spark, path, schema) if fmt == "json" else spark.read.schema(schema).parquet(path)
    return out


def export_shop(spark: SparkSession, shop: Shop, target: str, fmt: str = "json") -> DataFrame:
    """Write the four tables and then the counters to ``target``; report rows written.

    ``target`` must be a new folder or an earlier, interrupted export to the
    same place. An export is complete only once its manifest exists, and the
    manifest is written last, so a stopped run leaves no complete-looking
    export; a rerun rewrites the tables and finishes it. Rerunning a complete
    export only returns its manifest.
    """
    manifest_path = f"{target}/{_MANIFEST}"
    try:
        return spark.read.schema("table_name string, rows_written bigint").json(manifest_path)
    except AnalysisException:
        pass
    counts = []
    for name in EXPORT_ORDER:
        df, schema = _frames(shop)[name], TABLE_SCHEMAS[name]
        path = f"{target}/{name}"
        if fmt == "json":
            write_json(df, path, mode="overwrite")
            written = read_json(spark, path, schema)
        else:
            write_parquet(df, path, mode="overwrite")
            written = spark.read.schema(schema).parquet(path)
        counts.append((name, written.count()))
    manifest = spark.createDataFrame(counts, "table_name string, rows_written bigint").coalesce(1)
    manifest.write.mode("errorifexists").json(manifest_path)
    return spark.read.schema("table_name string, rows_written bigint").json(manifest_path)
