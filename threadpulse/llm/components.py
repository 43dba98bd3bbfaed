"""Connected components of a link table, as Spark jobs over slim id pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in the links ``a, b``; a component is named by its smallest id.

    Alternates two steps until every id is linked to its component's smallest
    one only: every node links its larger neighbours, then its smaller ones, to
    the smallest id it knows. Each step keeps the components and at most the
    number of links, and a few steps, about the logarithm of the longest chain,
    are enough. Minima are combined before each shuffle, and the rows of a large
    component are two ids each.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        ends = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("larger"))
        if ends.where("smaller > 1 or (smaller = 1 and larger > 0)").isEmpty():
            break
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        large = written(both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("root").alias("lo")), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(F.explode(F.array(F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("edge"))
        edges = written(small.select("edge.*").where("hi <> lo").distinct(), "links")
    members = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id"))
    return members.unionByName(members.select(F.col("component_id").alias("id"), "component_id").distinct())
