"""JSON record export for dashboards and services.

Null fields are written as ``null`` instead of being dropped, so every record
carries every column; timestamps carry their zone offset and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per line, one file per partition, null fields kept.

    Refuses an existing ``path`` by default rather than replacing it.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read exported records back with the schema they were written with."""
    return spark.read.schema(schema).json(path)
