"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from threadpulse.session import work_dir


def nullable(schema: StructType) -> StructType:
    """The same columns, each of which may hold null."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    The plan behind it is cut there: later steps read files that survive the
    loss of an executor instead of computing it again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_in(df: DataFrame, column: str, ids: DataFrame, words: int = 1 << 17) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among the values of the one-column ``ids``.

    A bitmap of ``64 * words`` bits, one row for each 64, is the only thing
    broadcast, so its size does not depend on the data. No row that is among
    ``ids`` is lost; a few others can stay, so results must not rely on it. It
    keeps long rows out of a shuffle that an exact join would need.
    """
    def slot(value):
        return F.pmod(F.xxhash64(value), F.lit(64 * words))

    name = ids.columns[0]
    bitmap = (
        ids.select(slot(F.col(name)).alias("slot"))
        .groupBy((F.col("slot") / 64).cast("long").alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("_bits"))
    )
    return (
        df.withColumn("_slot", slot(F.col(column)))
        .join(F.broadcast(bitmap), F.expr("cast(_slot / 64 as bigint) = _word"))
        .where("shiftright(_bits, cast(_slot % 64 as int)) & 1 = 1")
        .drop("_slot", "_word", "_bits")
    )
