"""Near duplicates among embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The first
lists come from random projections: vectors on the same side of some random
planes are compared with each other. How likely a plane parts two vectors
depends on their angle only, so the number of projections that finds nearly
every link is known beforehand. It grows slowly with the table, as do the
planes that keep the compared sets small. Then, a few times, all vectors that
share a neighbour are compared with each other, since neighbours of neighbours
are likely to be neighbours too.

Neighbours at or above the threshold are links, and links make components. A
list whose neighbours are all links is saturated: there may be more of them.
While there are such lists, the search goes on with other projections, and only
for neighbours outside a vector's own component, so a large group does not hide
its links to others. In the end, links inside each component are counted block
by block without forming pairs. Equal vectors are one vector in all of this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.components import components
from threadpulse.llm.tables import written

#: Length of a neighbour list.
NEIGHBOURS = 6
#: Vectors of a label that a projection leaves together on average, and the least chance of a link to be compared in one.
TYPICAL = 1024
FOUND = 0.9999
ROUNDS = 2
#: Vectors around a shared neighbour that are compared at once, and vectors in a block of a larger set.
TOGETHER = 256
BLOCK = 2048

_ROW = "part string, vec_id long, mark long, vector binary"


def _matrix(vectors: pa.Array | list[bytes]) -> np.ndarray:
    """Unit rows of vectors of equal length, in double precision."""
    found = np.stack([np.frombuffer(v.as_buffer() if isinstance(v, pa.Scalar) else v, "<f8") for v in vectors])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def projections_for(largest: int, threshold: float) -> tuple[int, int]:
    """How many planes a projection has, and how many projections there are, for ``largest`` vectors of one label."""
    planes = max(0, math.ceil(math.log2(max(1, largest) / TYPICAL)))
    together = (1 - math.acos(threshold) / math.pi) ** planes  # of two vectors that are just linked
    return planes, 1 if together == 1 else math.ceil(math.log(1 - FOUND) / math.log(1 - together))


def _projected(planes: int, projections: range) -> Callable:
    """Each vector once for each projection: ``part`` has its label and its sides of the planes."""

    columns = ["vec_id", "mark", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) // 8 for v in batch["vector"]], int)
            for size in np.unique(sizes).tolist():
                some = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit, labels = _matrix(some["vector"]), some["label"].to_pylist()
                for k in projections:
                    sides = (unit @ np.random.default_rng((k, size)).normal(size=(size, planes)) > 0) @ (1 << np.arange(planes))
                    parts = [f"{k}/{size}/{label}/{s}" for label, s in zip(labels, sides.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(parts), *(some[x] for x in columns)], ["part", *columns])

    return run


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by ``part``; a large part is split in blocks, and each two of them meet in a part of their own.

    ``side`` is 0 in a part that holds one block, and else tells its two blocks apart.
    """
    large = written(rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"), "large")
    rows = rows.join(large, "part", "left").withColumn("own", F.expr("pmod(xxhash64(vec_id), coalesce(blocks, 1L))"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0L, coalesce(blocks, 1L) - 1)")))
    rows = rows.withColumns({"part": F.expr("concat_ws('/', part, least(own, other), greatest(own, other))"), "side": F.expr("int(sign(own - other))")})
    return rows.drop("blocks", "own", "other").repartition("part").sortWithinPartitions("part")


def _runs(batches: Iterator[pa.RecordBatch], size: float = math.inf) -> Iterator[tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]]:
    """Ids, marks and unit vectors of neighbouring rows with equal ``part``, at most ``size`` at once, each with those to compare them with."""
    part, rows = None, []

    def sets() -> Iterator:
        if rows:
            side, ids, marks, vectors = zip(*rows)
            side, ids, marks, unit = np.array(side), np.array(ids), np.array(marks), _matrix(vectors)
            for k in np.unique(side).tolist():
                if (side == -k).any():
                    yield tuple((x[side == k], x[side == -k]) for x in (ids, marks, unit))

    for batch in batches:
        for p, *row in zip(*(batch[x].to_pylist() for x in ("part", "side", "vec_id", "mark", "vector"))):
            if p != part or len(rows) == size:
                yield from sets()
                part, rows = p, []
            rows.append(row)
    yield from sets()


def _nearest(size: float = math.inf) -> Callable:
    """For each vector of a run, its nearest there among those with another component, which is the mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, others), (own, component), (unit, against) in _runs(batches, size):
            cosine = unit @ against.T
            cosine[own[:, None] == component] = -2
            k = min(NEIGHBOURS, len(others))
            best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            found = np.take_along_axis(cosine, best, axis=1).ravel()
            real = found > -2
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, k)[real]), pa.array(others[best].ravel()[real]), pa.array(found[real])], ["vec_id", "other", "cosine"]
            )

    return run


def _lists(found: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The best ``NEIGHBOURS`` of each vector among those found and its list before, with their ``place`` from 1."""
    found = found.unionByName(before.drop("place")) if before is not None else found
    best = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")
    merged = found.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"))
    return written(merged.withColumn("place", F.row_number().over(best)).where(F.col("place") <= NEIGHBOURS), "lists")


def _neighbours(vectors: DataFrame, planes: int, projections: range) -> DataFrame:
    """``vec_id, other, cosine, place``: the nearest neighbours of each vector outside its component, the ``mark`` of ``vectors``."""
    pairs = "vec_id long, other long, cosine double"
    lists = _lists(_in_blocks(vectors.mapInArrow(_projected(planes, projections), _ROW)).mapInArrow(_nearest(), pairs))
    for _ in range(ROUNDS):
        around = lists.selectExpr("vec_id as hub", "other as vec_id").unionByName(lists.selectExpr("other as hub", "vec_id")).unionByName(
            vectors.selectExpr("vec_id as hub", "vec_id")).distinct()
        rows = around.join(vectors, "vec_id").selectExpr("string(hub) as part", "0 as side", "vec_id", "mark", "vector")
        rows = rows.repartitionByRange("part", "vec_id").sortWithinPartitions("part", "vec_id")
        lists = _lists(rows.mapInArrow(_nearest(TOGETHER), pairs), lists)
    return lists


def _component_links(threshold: float) -> Callable:
    """Links of each vector with those that meet it in a part, itself among them, as counts; the mark says how many copies a vector has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, _), (_, copies), (unit, against) in _runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((unit @ against.T >= threshold) @ copies)], ["vec_id", "n"])

    return run


def _counted(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links`` of all vectors in a component: each block of it against each."""
    rows = groups.withColumnRenamed("id", "vec_id").join(vectors, "vec_id").selectExpr("string(component_id) as part", "vec_id", "copies as mark", "vector")
    counts = _in_blocks(rows).mapInArrow(_component_links(threshold), "vec_id long, n long")
    return written(counts.groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links")), "counts")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Vectors with equal labels are linked when their cosine is at least
    ``threshold``. ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks that row. A vector links with nothing when its label is
    null, when it is null or zero, or when it holds a null or a value that is
    not finite. ``vec_id`` must be unique and not negative.
    """
    usable = "label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(v, "<f8").tobytes() for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(found, pa.binary())], ["vec_id", "label", "vector"])

    rows = embeddings.where(usable).selectExpr("vec_id", "cast(label as string) as label", "embedding")
    every = written(rows.mapInArrow(packed, "vec_id long, label string, vector binary"), "vectors")
    vectors = written(every.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    planes, projections = projections_for(largest or 0, threshold)
    marked, links, first = vectors.withColumn("mark", F.col("vec_id")), None, 0
    while True:
        lists = _neighbours(marked, planes, range(first, first + projections))
        linked = lists.where(F.col("cosine") >= threshold)
        found = linked.selectExpr("vec_id as a", "other as b")
        groups = written(components(found if links is None else found.unionByName(links)), "groups")
        if linked.where(F.col("place") == NEIGHBOURS).isEmpty():
            break
        marked = written(vectors.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").withColumn("mark", F.coalesce("component_id", "vec_id")), "marked")
        links, first = groups.selectExpr("id as a", "component_id as b"), first + projections
    counts = _counted(vectors, groups, threshold)
    found = written(groups.withColumnRenamed("id", "first_id").join(counts.withColumnRenamed("vec_id", "first_id"), "first_id"), "groups")
    copied = vectors.where("copies > 1").withColumnRenamed("vec_id", "first_id")
    ids = every.join(copied, ["label", "vector"], "left").selectExpr("vec_id", "coalesce(first_id, vec_id) as first_id", "coalesce(copies, 1L) as copies")
    found = ids.join(found, "first_id", "left").selectExpr(
        "vec_id", "coalesce(n_links, copies - 1) as n_links", "coalesce(component_id, first_id) as component_id"
    )
    return embeddings.select("vec_id").join(found, "vec_id", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0L) as n_links", "coalesce(component_id, vec_id) as component_id", "coalesce(component_id, vec_id) = vec_id as kept"
    )
