"""Exact join of documents whose sets of word shingles have a high Jaccard similarity.

Universe partition and pigeonhole. Sets of similar size share a partition of
all possible shingles into segments. Two similar sets differ in few shingles,
so in few segments; the others, where they agree, give the same *signature*,
a hash of the shingles inside. Signatures meet in one shuffle, and every
candidate pair that they give is verified on the whole sets.

With ``J`` the threshold, two sets of sizes r and s at or above it differ in at
most ``(r + s) * (1 - J) / (1 + J)`` shingles. As their sizes differ by a
factor J at most, a set of n differs from any similar one in ``n * (1 - J) / J``.

* A set sends, of its non-empty segments, as many as these differences and
  ``1 + spare(n)`` more, those whose signatures are smallest. Similar sets then
  have ``spare + 1`` of them in common.
* A set with fewer non-empty segments sends its smallest shingles as segments
  of their own too.
* The smallest sets differ in one shingle at most. For them the whole set is
  one segment, looked up by its own signature and by those of its one-deletion
  neighbours.
* Cost decides which segments count. A signature that more than ``FEW`` sets
  have, such as one from a passage in thousands of documents, is expensive. A
  set with enough other signatures does without them (at most ``spare``), which
  by the count above loses no pair.
* The sets with more send their signatures again, with those now known to be
  expensive last. A set that shares a passage with many others, but has enough
  text of its own, is then done.
* What is left are mostly large groups of near copies. Each set is verified
  against one leader for each of its signatures, the set with the most in
  common with the others. That joins nearly all of a group in a number of pairs
  that grows with its size only. Signatures whose sets are all in one component
  are done, and so are candidate pairs inside one. For the others, only the sets outside the largest component are
  compared with the rest, by sketches that exclude most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.components import components
from threadpulse.llm.tables import likely_in, written
from threadpulse.llm.words import mix, shingle_sets

#: A signature of more sets than this is expensive: its pairs are not all formed.
FEW = 8
#: Each band of sizes is this many times as wide as the one before.
BAND = 4
#: Segments for each shingle of the largest set of a band.
SEGMENTS = 0.5
#: 64-bit words of a sketch.
WORDS = 64
#: So many sets are compared with up to so many others in one block.
BLOCK = 1024
OTHERS = 16 * BLOCK
#: Signatures go to an Arrow batch of about this many rows.
ROWS = 1 << 17
#: Sets leave a task in Arrow batches of so many, so that only these are in memory together.
SETS = 1000
#: Bits of the table that tells expensive signatures (2 MB, whatever the data).
COMMON_BITS = 1 << 24


def tiny(threshold: Fraction) -> int:
    """Similar sets that are no larger than this differ in one shingle at most."""
    return -(-(1 + threshold) // (1 - threshold)) - 1


def spare(size: int) -> int:
    """Signatures sent beyond those that a match needs."""
    return size // 20


def _cheapest(found: np.ndarray, needed: int, common: np.ndarray | None) -> np.ndarray:
    """The first ``needed`` signatures in an order that all sets share: those marked in ``common`` last, else by value."""
    if needed >= len(found):
        return found
    if common is None:
        return np.partition(found, needed - 1)[:needed]
    slot = found & np.uint64(COMMON_BITS - 1)
    marked = (common[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
    return found[np.argpartition((found >> np.uint64(1)) | (marked << np.uint64(63)), needed - 1)[:needed]]


def signatures(shingles: np.ndarray, threshold: Fraction, common: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """The signatures of one non-empty set, and how many expensive ones it can do without.

    ``common`` is a bitmap of signatures to avoid. Sets only meet for certain if they use the same one.
    """
    size, p, q = len(shingles), threshold.numerator, threshold.denominator
    smallest = -(-size * p // q)  # size of a similar set
    codes, out, skip, low = mix(shingles), [], spare(smallest), tiny(threshold)
    if size <= low:
        whole = codes.sum(dtype=np.uint64)
        out.append(mix(np.concatenate(([whole], whole - codes)) + np.uint64(1)))
    while size >= tiny(threshold) and low * p <= size * q:  # pairs whose larger set has low to high shingles
        high = low * BAND
        if size < high:
            count = int(high * SEGMENTS)
            segment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            found = mix(np.add.reduceat(codes, first) + mix(segment[first] + np.uint64(low << 32)))
            needed = size * (q - p) // p + 1 + spare(size)
            if len(found) < needed:
                found, skip = np.concatenate((found, _cheapest(mix(codes + np.uint64(2)), size - smallest + 1, common))), 0
            else:
                found = _cheapest(found, needed, common)
            out.append(found)
        low = high
    return np.concatenate(out), skip


def set_id(shingles: np.ndarray) -> int:
    """A name of 63 bits: equal sets have equal names."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True))[0] >> np.uint64(1))


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"], width)]
            columns = [batch["doc_id"], *(pa.array(x, pa.int64()) for x in zip(*sets))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return run


def _signatures(width: int, threshold: Fraction, common: np.ndarray | None):
    def rows(names: list[tuple], found: list[np.ndarray]) -> pa.RecordBatch:
        columns = (np.repeat(x, [len(f) for f in found]) for x in np.array(names, np.int64).T)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.concatenate(found).view(np.int64), *columns)], ["signature", "set_id", "size", "skip"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # exact copies in this task give nothing new
        names, found, count = [], [], 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (name := set_id(shingles)) not in sent:
                    if len(sent) >= 1_000_000:
                        sent.clear()
                    sent.add(name)
                    some, skip = signatures(shingles, threshold, common)
                    names.append((name, len(shingles), skip)), found.append(some)
                    count += len(some)
                    if count >= ROWS:
                        yield rows(names, found)
                        names, found, count = [], [], 0
        if found:
            yield rows(names, found)

    return run


def _met(rows: np.ndarray, threshold: Fraction, leader: int | None = None) -> pa.RecordBatch:
    """Pairs of the sets that share a signature; those of an expensive one with its first set.

    ``rows`` has columns signature, set, size and skip in this order, each signature whole.
    """
    signature, name, size, skip = rows.T
    first = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1]))) if len(rows) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(rows)))
    cheap = np.repeat((counts <= FEW) & (leader is None), counts)
    pairs = [np.zeros((0, 2), np.int64)]
    for k in range(1, min(FEW, len(rows))):
        i = np.flatnonzero(cheap[:-k] & (signature[:-k] == signature[k:]))
        i = i[np.minimum(size[i], size[i + k]) * threshold.denominator >= np.maximum(size[i], size[i + k]) * threshold.numerator]
        pairs.append(np.stack((name[i], name[i + k]), axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    leaders = np.repeat(name[first], counts) if leader is None else np.full(len(rows), leader)
    dear, none = ~cheap, len(pairs)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((pairs[:, 0], leaders[dear]))),
            pa.array(np.concatenate((pairs[:, 1], name[dear]))),
            pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(signature[dear])]),
            pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(skip[dear])]),
        ],
        ["a", "b", "signature", "skip"],
    )


def _meet(threshold: Fraction):
    """Runs over rows ordered by signature and set; keeps no more than ``FEW`` rows between batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, dear = np.zeros((0, 4), np.int64), None  # the last signature's rows; or it and its first set, if expensive
        for batch in batches:
            rows = np.concatenate((rest, np.stack([batch[k].to_numpy() for k in ("signature", "set_id", "size", "skip")], axis=1)))
            rows = rows[np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))] if len(rows) else rows
            if dear:
                more = int(np.searchsorted(rows[:, 0], dear[0], "right"))
                yield _met(rows[:more], threshold, dear[1])
                rows = rows[more:]
            if len(rows):
                last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
                dear = (int(rows[-1, 0]), int(rows[last, 1])) if len(rows) - last > FEW else None
                rows, rest = (rows, rows[:0]) if dear else (rows[:last], rows[last:].copy())
                yield _met(rows, threshold)
            else:
                rest = rows
        yield _met(rest, threshold)

    return run


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: enough to tell the shingles of two documents apart."""
    return (shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    few = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, 5)
    out = np.zeros((len(few), 8), np.uint8)
    out[:, :5] = few
    return out.view("<u8").ravel()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``SETS`` at a time."""
    return (batch.slice(at, SETS) for batch in batches for at in range(0, len(batch), SETS))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([_packed(s) for s in sets], pa.binary())], ["set_id", "shingles"]
            )

    return run


def _similar(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.sort(np.concatenate((_unpacked(x), _unpacked(y))))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common * threshold.denominator >= (len(both) - common) * threshold.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sketches(width: int):
    """For each set, the parity of its shingles in each of ``64 * WORDS`` slots.

    Two sketches differ in no more slots than their sets do in shingles, so a
    pair whose sketches differ in too many is not similar.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
            found = [np.packbits(np.bincount(s % np.uint64(64 * WORDS), minlength=64 * WORDS) & 1).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(found, pa.binary())],
                ["set_id", "size", "sketch"],
            )

    return run


def _sketch_pairs(threshold: Fraction, best_only: bool):
    """Pairs of a row with ``side`` 0 and one with ``side`` 1 in the same ``part`` whose sketches allow them to be similar.

    Only those with different roots; for ``best_only``, just the closest of each row with ``side`` 0.
    """
    p, q = threshold.numerator, threshold.denominator

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        left, right = ([r for r in rows if r[0] == side] for side in (0, 1))
        found = [np.zeros((0, 3), np.int64)]
        if left and right:
            names, sizes, roots = (np.array([r[k] for r in right], np.int64) for k in (1, 2, 3))
            sketches = np.frombuffer(b"".join(r[4] for r in right), np.uint64).reshape(-1, WORDS)
            for _, name, size, root, sketch in left:
                near = np.flatnonzero((roots != root) & (np.abs(sizes - size) * (p + q) <= (sizes + size) * (q - p)))
                apart = np.bitwise_count(sketches[near] ^ np.frombuffer(sketch, np.uint64)).sum(axis=1, dtype=np.int64)
                some = apart * (p + q) <= (sizes[near] + size) * (q - p)
                near, apart = near[some], apart[some]
                if best_only and len(near):
                    first = [np.lexsort((names[near], apart))[0]]
                    near, apart = near[first], apart[first]
                found.append(np.stack((np.full(len(near), name), names[near], apart), axis=1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found).T.copy()], ["a", "b", "apart"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, []
        for batch in batches:
            for now, *row in zip(*(batch[k].to_pylist() for k in ("part", "side", "set_id", "size", "root", "sketch"))):
                if now != part:
                    yield compared(rows)
                    part, rows = now, []
                rows.append(row)
        yield compared(rows)

    return run


def _close_members(members: DataFrame, threshold: Fraction, best_only: bool) -> DataFrame:
    """Pairs ``a, b`` of different roots in each ``cluster`` of ``set_id, size, sketch, root`` that may be similar.

    The sets outside the cluster's largest root are compared with all of the cluster, block by block.
    """
    roots = members.groupBy("cluster", "root").agg(F.count("*").alias("n"))
    largest = roots.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    largest = largest.where("`all` > most").selectExpr(
        "cluster", "main", f"cast(ceil((`all` - most) / {BLOCK}) as bigint) as blocks", f"cast(ceil(`all` / {OTHERS}) as bigint) as others"
    )
    rows = members.join(written(largest, "blocks"), "cluster")
    own = "pmod(xxhash64(set_id), {})".format
    outside = rows.where("root <> main").withColumn("x", F.expr(own("blocks"))).withColumn("y", F.explode(F.expr("sequence(0L, others - 1)")))
    inside = rows.withColumn("x", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("y", F.expr(own("others")))
    sides = [side.selectExpr("concat_ws('/', cluster, x, y) as part", f"{k} as side", "set_id", "size", "root", "sketch") for k, side in enumerate((outside, inside))]
    found = sides[0].unionByName(sides[1]).repartition("part").sortWithinPartitions("part").mapInArrow(_sketch_pairs(threshold, best_only), "a long, b long, apart long")
    return found.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")) if best_only else found.select("a", "b")


def _close_pairs(pairs: DataFrame, sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Those of the pairs ``a, b`` whose sketches allow them to be similar, and how far these are ``apart``."""
    p, q = threshold.numerator, threshold.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            x, y = (np.frombuffer(b"".join(batch[k].to_pylist()), np.uint64).reshape(-1, WORDS) for k in ("x", "y"))
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(apart)], ["a", "b", "apart"])
            yield out.filter(pa.array(apart * (p + q) <= batch["sizes"].to_numpy() * (q - p)))

    x, y = (sketches.select(F.col("set_id").alias(k), F.col("size").alias(f"{k}_size"), F.col("sketch").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    both = pairs.join(x, "a").join(y, "b").selectExpr("a", "b", "x", "y", "a_size + b_size as sizes")
    return both.mapInArrow(run, "a long, b long, apart long")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Those of the pairs of sets ``a, b`` that are similar, by their whole shingle sets."""
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    whole = _asked(pairs, docs, sets).mapInArrow(_sets(width), "set_id long, shingles binary")
    x, y = (whole.select(F.col("set_id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return written(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(threshold), "a long, b long").distinct(), "links")


def _asked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """A document for each set in the pairs ``a, b``, and a few others."""
    names = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return likely_in(docs, "doc_id", sets.join(names, "set_id", "left_semi").select("first_doc"))


def _common(dear: DataFrame) -> np.ndarray:
    """The signatures of ``dear`` as a bitmap; if these are too many for it, those of the most sets."""
    counts = written(dear.groupBy("signature").agg(F.floor(F.log2(F.count("*"))).alias("level")), "counts")
    limit, total = 0, 0
    for level, n in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # 64 levels at most
        total += n
        if total > COMMON_BITS // 8:
            limit = level + 1
            break
    words = (
        counts.where(F.col("level") >= limit).select(F.expr(f"signature & {COMMON_BITS - 1}L").alias("slot"))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.expr("cast(slot % 64 as int)"))).alias("bits"))
        .toArrow()
    )
    out = np.zeros(COMMON_BITS // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _candidates(docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` of sets with a cheap signature in common, and ``a, b, signature, skip, n`` for sets that need expensive ones.

    Of these, ``a`` is the first set of the signature, and ``n`` the number of them that set ``b`` has.
    """
    asked, common, pairs = docs, None, None
    for again in (False, True):
        found = written(
            asked.mapInArrow(_signatures(width, threshold, common), "signature long, set_id long, size long, skip long")
            .repartition("signature").sortWithinPartitions("signature", "set_id")
            .mapInArrow(_meet(threshold), "a long, b long, signature long, skip long"),
            "candidates",
        )
        cheap = found.where("signature is null").select("a", "b")
        pairs = cheap if pairs is None else pairs.unionByName(cheap)
        dear = found.where("signature is not null")
        needy = written(dear.groupBy("b").agg(F.count("*").alias("n"), F.max("skip").alias("most")).where("n > most").drop("most"), "needy")
        if again or needy.isEmpty():
            break
        common = _common(dear)
        asked = likely_in(docs, "doc_id", sets.join(needy.select(F.col("b").alias("set_id")), "set_id", "left_semi").select("first_doc"))
    return written(pairs.distinct(), "pairs"), written(dear.join(needy, "b"), "candidates")


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that are not in one component yet."""
    x, y = (groups.select(F.col("id").alias(k), F.col("component_id").alias(r)) for k, r in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a", "left").join(y, "b", "left").where("coalesce(x, a) <> coalesce(y, b)").select("a", "b")


def _unsettled(dear: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``dear`` by which a set may still be linked with one of another component."""
    roots = groups.select(F.col("id").alias("b"), F.col("component_id").alias("root"))
    rows = written(dear.join(roots, "b", "left").withColumn("root", F.coalesce("root", "b")), "candidates")
    several = rows.groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("signature")
    rows = written(rows.join(several, "signature", "left_semi"), "candidates")
    return rows.join(rows.groupBy("b").agg(F.count("*").alias("left"), F.max("skip").alias("most")).where("left > most").select("b"), "b", "left_semi")


def jaccard_groups(docs: DataFrame, threshold: Fraction = Fraction(3, 4), width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Documents whose sets of ``width``-word shingles have a Jaccard similarity
    of at least ``threshold`` are linked; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A text with fewer words is one shingle;
    null and wordless texts have none and link with nothing.
    """
    docs = docs.select("doc_id", "text")
    sizes = written(docs.mapInArrow(_sizes(width), "doc_id long, n_shingles long, set_id long"), "sets")
    sets = written(sizes.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc")), "sets")
    pairs, dear = _candidates(docs, sets, width, threshold)
    leaders = dear.groupBy("signature").agg(F.max_by("b", F.struct("n", "b")).alias("leader"))
    stars = written(dear.join(leaders, "signature").where("leader <> b").select(F.col("leader").alias("a"), "b").distinct(), "pairs")
    pairs = pairs.unionByName(stars)
    sketches = written(
        _asked(pairs, docs, sets).mapInArrow(_sketches(width), "set_id long, size long, sketch binary").dropDuplicates(["set_id"]), "sketches"
    )
    pairs = written(_close_pairs(pairs, sketches, threshold), "pairs")
    closest = pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a"))
    groups = written(components(_verified(closest, docs, sets, width, threshold)), "groups")
    dear = written(_unsettled(dear, groups), "candidates")
    clusters = components(dear.select("a", "b").distinct()).withColumnsRenamed({"id": "set_id", "component_id": "cluster"})
    members = written(sketches.join(clusters, "set_id").join(dear.select(F.col("b").alias("set_id")), "set_id", "left_semi"), "members")
    for best_only in (True, False):
        roots = groups.withColumnsRenamed({"id": "set_id", "component_id": "root"})
        members = written(members.drop("root").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "members")
        apart = _close_members(members, threshold, best_only).select("a", "b")
        if best_only:
            apart = apart.unionByName(_between(pairs, groups))
        apart = written(apart, "pairs")
        if apart.isEmpty():
            break
        more = _verified(apart, docs, sets, width, threshold)
        if not more.isEmpty():
            known = groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
            groups = written(components(known.unionByName(more)), "groups")
    named = sets.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("component_id", "set_id").alias("root")
    )
    named = written(named, "groups")
    least = written(named.groupBy("root").agg(F.min("first_doc").alias("component_id")), "groups")
    named = written(named.join(least, "root").select("set_id", "component_id"), "groups")
    return sizes.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
