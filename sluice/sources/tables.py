"""Declared schemas of the input tables and a loader that applies them.

Every job reads its inputs through :func:`load`, so a scan carries the declared schema
(no inference) and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "http_log": T.StructType([T.StructField(c, S) for c in
                              ("host", "url", "dstip", "ip", "getorpost", "date", "hour")]),
    "calls": T.StructType([
        T.StructField("calling_number", S), T.StructField("called_number", S),
        T.StructField("btime", T.LongType()), T.StructField("answerdur", T.LongType())]),
    "c_record": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("created", T.TimestampNTZType()),
        T.StructField("kind", S), T.StructField("detail", S), T.StructField("level", T.IntegerType())]),
    "phone_index": T.StructType([T.StructField(c, S) for c in ("section", "province", "city", "operator")]),
    "home_index": T.StructType([T.StructField(c, S) for c in ("section", "city", "operator")]),
    "fraud_rules": T.StructType([
        T.StructField("in_dive_out", T.IntegerType()), T.StructField("day_count", T.IntegerType())]),
    "fraud_numbers": T.StructType([T.StructField("phonenum", S)]),
    "domains": T.StructType([T.StructField("domain", S)]),
    "listed_hosts": T.StructType([T.StructField("host", S)]),
    "dial_codes": T.StructType([T.StructField("code", S)]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register each table under ``root`` as a temporary view of its name, with its declared schema.

    Lets the jobs' inputs be queried with ``spark.sql``; the views read lazily, so filters
    and column choices of a query still reach the Parquet scan. Returns the view names.
    """
    names = list(names or SCHEMAS)
    for name in names:
        load(spark, root, name).createOrReplaceTempView(name)
    return names


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).calls``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)
