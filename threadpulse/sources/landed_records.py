"""Landed JSON records: typed rows for those that fit the declared schema, a reason for the rest.

Spark's lenient readers turn a number into text and a wrong value into null. Here
a record is parsed once, into a ``variant``, which still knows the kind of each
value, so a field that holds another kind than declared is noticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED, MISFIT, UNREADABLE = "accepted", "misfit", "unreadable"

#: Kinds of JSON values that each declared type takes.
KINDS = {
    T.LongType(): "BIGINT",
    T.DoubleType(): "BIGINT|DOUBLE|DECIMAL.*",
    T.StringType(): "STRING",
    T.TimestampType(): "STRING",
}


def _field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def _kind(value: Column) -> Column:
    """BIGINT, STRING, OBJECT<...> and so on; VOID for a JSON null, null for a missing field."""
    return F.schema_of_variant(value)


def _typed(value: Column, kind: T.DataType) -> Column:
    if kind == T.TimestampType():
        return F.try_variant_get(value, "$", "string").try_cast("timestamp")
    return F.try_variant_get(value, "$", kind.simpleString())


def _fits(value: Column, kind: T.DataType, required: bool) -> Column:
    """Whether a field's value is of the declared kind; if not ``required``, it may also be null or missing."""
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        fields = kind.elementType.fields

        def item_fits(item: Column) -> Column:
            good = _kind(item).startswith("OBJECT")
            for f in fields:
                good = good & _fits(_field(item, f.name), f.dataType, required=False)
            return good | (_kind(item) == "VOID")

        return F.coalesce(_kind(value).startswith("ARRAY") & F.forall(items, item_fits), F.lit(False))
    fits = _kind(value).rlike(f"^({KINDS[kind]})$")
    if kind in (T.TimestampType(), T.DoubleType(), T.LongType()):
        fits = fits & _typed(value, kind).isNotNull()
    return F.coalesce(fits, F.lit(False)) if required else F.coalesce(fits | (_kind(value) == "VOID"), F.lit(True))


def _row(value: Column, schema: T.StructType) -> Column:
    def column(f: T.StructField) -> Column:
        field = _field(value, f.name)
        if isinstance(f.dataType, T.ArrayType):
            items = F.try_variant_get(field, "$", "array<variant>")
            return F.transform(items, lambda item: F.when(_kind(item) != "VOID", _row(item, f.dataType.elementType)))
        return _typed(field, f.dataType)

    return F.struct(*[column(f).alias(f.name) for f in schema.fields])


def sort_records(records: DataFrame, schema: T.StructType, text: str = "text") -> DataFrame:
    """``records`` with ``outcome`` and ``row``, the typed values of an accepted record.

    ``unreadable``: not well-formed JSON, or no text at all. ``misfit``: a field of
    the schema is missing or null, or a field, also of an array's items, holds
    another kind of value than declared. Fields of items may be missing or null, and
    so may whole items. Undeclared fields are ignored.
    """
    parsed = records.withColumn("_value", F.try_parse_json(text))
    value, good = F.col("_value"), F.lit(True)
    for f in schema.fields:
        good = good & _fits(_field(value, f.name), f.dataType, required=True)
    outcome = F.when(value.isNull(), UNREADABLE).when(good, ACCEPTED).otherwise(MISFIT)
    return (parsed.withColumn("outcome", outcome)
            .withColumn("row", F.when(F.col("outcome") == ACCEPTED, _row(value, schema)))
            .drop("_value"))


def load_records(spark: SparkSession, records: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Sort ``records``, write them below ``path`` and return what was written.

    ``path/sorted`` holds every record once, parsed once, in a folder for each
    outcome. Accepted ones keep their typed ``row`` only, the others their ``text``
    as it landed; :func:`accepted` and :func:`quarantined` read either part.
    """
    kept = sort_records(records, schema).withColumn("text", F.when(F.col("outcome") != ACCEPTED, F.col("text")))
    kept.write.partitionBy("outcome").parquet(f"{path}/sorted")
    return spark.read.schema(kept.schema).parquet(f"{path}/sorted")


def accepted(loaded: DataFrame) -> DataFrame:
    """The typed snapshots among loaded records."""
    return loaded.where(F.col("outcome") == ACCEPTED).select("row.*")


def quarantined(loaded: DataFrame) -> DataFrame:
    """Records that were set aside, with their text and the reason."""
    return loaded.where(F.col("outcome") != ACCEPTED).drop("row")
