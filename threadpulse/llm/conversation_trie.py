"""Conversations that begin with the same turns, as a prefix tree of all of them.

Each turn gets an id of 16 bytes: the length of its text and a digest of role
and text. A conversation is then one byte string, its ids end to end, and a node
of the prefix tree is a beginning of such a string that stops between two ids.

Equal conversations are brought together first. The distinct strings are dealt
to tasks by ranges, so a first turn that a third of all conversations share is
spread over many tasks. Each task puts its strings in an adaptive radix tree and
reads the nodes off it. Nodes whose strings go on in the next task are the
beginnings of the first string of that task; their figures are sums and minima,
which are added up in the end. So are the figures of everything below them, as
each node is counted by one task only: the first that starts inside it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from threadpulse.llm.radix_tree import Node, RadixTree, shared_length
from threadpulse.llm.tables import written

#: Bytes of a turn id; the first four are the length of the text.
WIDTH = 16
#: Distinct conversations in the tree of one task, about.
TREE_ROWS = 20_000
#: Conversation ids of equal conversations are joined in runs of this range first.
RUN = 10_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
PARTS = NODES + ", node binary, parent binary"


def with_turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id, turn`` and ``turn_id``, which is equal for equal ``role`` and ``text`` only; null counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)), 256)
    return turns.select("conv_id", "turn", F.unhex(F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.substring(digest, 1, 24))).alias("turn_id"))


def conversation_keys(turn_ids: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, key``: the turn ids of each conversation end to end, in the order of ``turn``, null first."""
    rows = turn_ids.select("conv_id", F.struct("turn", "turn_id").alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.hex(t.turn_id)), "")
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(joined).alias("key"))


@dataclass
class Summary:
    """Of all conversations below some place: their number, the smallest id, and figures of the nodes there.

    ``tops`` are the rows of the highest nodes, which still lack their parent.
    """

    n_convs: int
    conv_id: int
    n_nodes: int
    n_leaves: int
    saved: int
    tops: list[int]


class NodeReader:
    """Reads the nodes of the prefix tree off a radix tree.

    ``start`` is the first key of this task, ``before`` that of the task before it
    and ``after`` that of the next one; None where there is none. Beginnings of
    ``start`` and ``after`` also lie in other tasks. Those of ``start`` are counted
    here, unless they are beginnings of ``before`` too.
    """

    def __init__(self, before: bytes | None, start: bytes | None, after: bytes | None):
        self.before, self.start, self.after = before, start, after
        self.rows: list[list] = []

    @staticmethod
    def _reach(path: bytes, bound: bytes | None) -> int:
        """Up to which length the beginnings of ``path`` are real beginnings of ``bound``; -1 for none."""
        return -1 if bound is None else min(shared_length(path, bound), len(bound) - 1)

    def read(self, tree: RadixTree) -> list[list]:
        """Rows of ``PARTS``, children before parents, without recursion."""
        done: dict[int, list[Summary]] = {}
        stack: list[tuple[Node, bytes, Node | None, bool]] = [(tree.root, b"", None, False)]
        while stack:
            node, path, parent, ready = stack.pop()
            if not ready:
                stack.append((node, path, parent, True))
                stack.extend((child, path + child.path, node, False) for child in node.children)
                continue
            summary = self._node(node, path, done.pop(id(node), []))
            if parent is not None:
                done.setdefault(id(parent), []).append(summary)
        return self.rows

    def _node(self, node: Node, path: bytes, below: list[Summary]) -> Summary:
        n_convs, conv_id, digest = node.value or (0, None, NO_MEMBERS)
        all_below = Summary(
            n_convs + sum(s.n_convs for s in below),
            min([s.conv_id for s in below] + ([conv_id] if node.value else [])),
            sum(s.n_nodes for s in below), sum(s.n_leaves for s in below), sum(s.saved for s in below),
            [row for s in below for row in s.tops],
        )
        first = len(path) - len(node.path)  # nodes at whole turns within this node's own bytes
        lengths = [0] if not path else range(len(path) // WIDTH * WIDTH, first, -WIDTH)
        if not lengths:
            return all_below
        before, start, after = (self._reach(path, b) for b in (self.before, self.start, self.after))
        for length in lengths:
            all_below = self._emit(path, length, all_below, digest if length == len(path) else NO_MEMBERS,
                                   shared=length <= max(start, after), own=length > max(start, after) or before < length <= start)
        return all_below

    def _emit(self, path: bytes, length: int, s: Summary, digest: str, shared: bool, own: bool) -> Summary:
        text_length = int.from_bytes(path[length - WIDTH : length - WIDTH + 4], "big") if length else 0
        saved = s.saved + (s.n_convs - own) * text_length
        leaves = s.n_leaves or int(not shared and s.n_nodes == 0)
        name = hashlib.sha256(path[:length]).digest() if shared else None
        for row in s.tops:
            self.rows[row][2] = None if shared else s.conv_id
            self.rows[row][9] = name
        self.rows.append([s.conv_id, length // WIDTH, None, s.n_convs, s.n_nodes, leaves, saved, digest, name, None])
        return Summary(s.n_convs, s.conv_id, int(own), leaves, saved, [len(self.rows) - 1])


def prefix_tree(turn_ids: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of all conversations, from the empty one on (``NODES``).

    ``turn_ids`` comes from :func:`with_turn_ids`; ``conversations`` adds ids that
    may have no turns. A node is named by its smallest member and its depth, that is the
    number of turns; its members are the conversations that begin with them.
    ``n_children`` and ``n_leaves`` count the nodes one turn further on and those
    below (or at) the node that nothing follows. ``saved_tokens`` is what storing
    each common beginning once would save in the node's whole subtree: the
    characters of a node's last text, once for each member but the first.
    ``ends_sha256`` is a digest of the ids of the conversations that end at the
    node, in ascending order with commas between them. Turns with equal ``turn``
    are ordered by their id, and repeated rows are turns of their own. Rows without
    a ``conv_id`` are left out. Without conversations there is no node at all.
    """
    spark = turn_ids.sparkSession
    members = (
        conversation_keys(turn_ids, conversations)
        .groupBy("key", F.expr(f"conv_id div {RUN}").alias("run"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    )
    members = written(members, "conversation-keys")
    tasks = max(1, -(-members.count() // TREE_ROWS))
    dealt = written(members.repartitionByRange(tasks, "key").withColumn("task", F.spark_partition_id()), "conversation-ranges")
    # One key for each task: the first of its range.
    starts = {r.task: bytes(r.key) for r in dealt.groupBy("task").agg(F.min("key").alias("key")).orderBy("task").collect()}
    order = sorted(starts)
    around = {
        task: (starts[order[k - 1]] if k > 1 else None, starts[task] if k else None, starts[order[k + 1]] if k + 1 < len(order) else None)
        for k, task in enumerate(order)
    }

    def read(task: tuple, rows: pa.Table) -> pa.Table:
        tree, last, value = RadixTree(), None, None
        rows = rows.sort_by([("key", "ascending"), ("run", "ascending")])
        for key, n, first, ids in zip(*(rows[c].to_pylist() for c in ("key", "n", "first", "ids"))):
            if key == last:
                value[0] += n
                value[2].update(b"," + ids.encode())
            else:
                last, value = key, [n, first, hashlib.sha256(ids.encode())]
                tree.insert(key, value)
        nodes = NodeReader(*around[task[0].as_py()]).read(tree)
        for row in nodes:
            row[7] = row[7] if isinstance(row[7], str) else row[7].hexdigest()
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), arrow)], schema=arrow)

    schema = spark.createDataFrame([], PARTS).schema
    arrow = to_arrow_schema(schema)
    parts = written(dealt.groupBy("task").applyInArrow(read, schema), "conversation-nodes")
    names = spark.createDataFrame([], NODES).columns
    shared = parts.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
        F.first("parent").alias("parent"),
    )
    shared = written(shared, "shared-nodes")
    whole = parts.where("node is null")
    open_rows = whole.where("parent is not null").select(*names, "parent").unionByName(shared.where("parent is not null").select(*names, "parent"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_conv_id"))
    joined = open_rows.join(parents, "parent").withColumn("parent_conv_id", F.col("_conv_id")).select(names)
    return whole.where("parent is null").select(names).unionByName(shared.where("parent is null").select(names)).unionByName(joined)
