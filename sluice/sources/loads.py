"""Loading raw call records into warehouse tables with a quarantine for unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.calls import CALL_COLUMNS, validate_calls
from sluice.sources.tables import SCHEMAS


def load_validated_calls(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str,
                         mode: str = "overwrite") -> DataFrame:
    """Load call records with the declared schema; unusable ones go to a quarantine table.

    Valid rows are written unchanged to ``table_path``; rejected rows with their
    ``reason`` to ``quarantine_path``. Every input row lands in exactly one of them.
    Returns the loaded valid rows.
    """
    checked = validate_calls(spark.read.schema(SCHEMAS["calls"]).parquet(raw_path))
    checked.where(F.col("reason").isNull()).select(*CALL_COLUMNS).write.mode(mode).parquet(table_path)
    checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    return spark.read.schema(SCHEMAS["calls"]).parquet(table_path)
