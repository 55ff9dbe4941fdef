"""Finds what conversations have in common at their beginnings, as a trie of turns.

Every turn gets a digest of fixed width, and a conversation is the string of its turns' digests. Conversations
are sorted by that string and cut into ranges; each task builds an adaptive radix tree over its range. The
tree branches by single bytes and packs bytes without a branch into one node, so only depths that are whole
numbers of digests are nodes of the trie.

A beginning that conversations in several ranges share lies on the first or last path of a range. Such rim
nodes, a few for each range, are added up afterwards. So a beginning, or a whole conversation, that a third of
all rows share is counted by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.session import save_work, ship_package

#: Bytes of a turn's digest.
WIDTH = 16
#: Turns in a range of conversations.
RANGE_TURNS = 50_000

NODES = ("path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long, bytes long, first_end long, ends string")


class Branches:
    """Nodes by their next byte, in the smallest of four layouts that has room.

    Up to 4 and up to 16 nodes are searched by a list of their bytes, up to 48 are found through an index of all
    bytes, and more have a slot for each byte.
    """

    __slots__ = ("room", "bytes", "slots")

    def __init__(self) -> None:
        self.room, self.bytes, self.slots = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.slots[byte]
        at = self.bytes[byte] - 1 if self.room == 48 else self.bytes.find(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Adds or replaces the node of a byte."""
        if self.room == 256:
            self.slots[byte] = node
            return
        at = self.bytes[byte] - 1 if self.room == 48 else self.bytes.find(byte)
        if at >= 0:
            self.slots[at] = node
            return
        if len(self.slots) == self.room:
            self._grow()
            self.put(byte, node)
            return
        self.slots.append(node)
        if self.room == 48:
            self.bytes[byte] = len(self.slots)
        else:
            self.bytes.append(byte)

    def _grow(self) -> None:
        known = self.items()
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.bytes, self.slots = bytearray(256), []
        elif self.room == 256:
            self.bytes, self.slots = bytearray(), [None] * 256
        else:
            return
        for byte, node in known:
            self.put(byte, node)

    def items(self) -> list[tuple[int, Node]]:
        if self.room == 256:
            return [(b, n) for b, n in enumerate(self.slots) if n is not None]
        if self.room == 48:
            return [(b, self.slots[at - 1]) for b, at in enumerate(self.bytes) if at]
        return list(zip(self.bytes, self.slots, strict=True))


class Node:
    """Keys that share ``packed`` after the byte that leads here; ``ends`` are the rows of those that end with it."""

    __slots__ = ("packed", "branches", "ends")

    def __init__(self, packed: bytes, ends: list[int]) -> None:
        self.packed, self.branches, self.ends = packed, Branches(), ends

    def insert(self, key: bytes, row: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.packed, at):
                rest = key[at : at + len(node.packed)]
                same = next((i for i, (a, b) in enumerate(zip(node.packed, rest)) if a != b), len(rest))
                below = Node(node.packed[same + 1 :], node.ends)
                below.branches, node.branches = node.branches, below.branches
                node.branches.put(node.packed[same], below)
                node.packed, node.ends = node.packed[:same], []
            at += len(node.packed)
            if at == len(key):
                node.ends.append(row)
                return
            following = node.branches.get(key[at])
            if following is None:
                node.branches.put(key[at], Node(key[at + 1 :], [row]))
                return
            node, at = following, at + 1


class _Part:
    """What is known of the trie below some depth: rows, smallest conversation, and the topmost nodes so far."""

    __slots__ = ("low", "high", "conv", "tops", "leaves", "saved", "open")

    def __init__(self) -> None:
        self.low, self.high, self.conv = None, -1, None
        self.tops = self.leaves = self.saved = 0
        self.open: list[int] = []

    def add(self, other: _Part) -> None:
        self.low = other.low if self.low is None else min(self.low, other.low)
        self.high = max(self.high, other.high)
        self.conv = other.conv if self.conv is None else min(self.conv, other.conv)
        self.tops += other.tops
        self.leaves += other.leaves
        self.saved += other.saved
        self.open += other.open


def _trie(root: Node, keys: list[bytes], convs: list[int], sizes: list[list[int]]) -> list[dict]:
    """Nodes of the trie over sorted keys; those on the first and last path carry their path and only what is whole below."""
    found: list[dict] = []
    # Nodes are done after all below them: each waits with its part, to which the nodes below add theirs.
    stack = [(root, -1, _Part(), None, False)]
    while stack:
        node, above, part, over, done = stack.pop()
        begin = above + 1 if above >= 0 else 0
        end = begin + len(node.packed)
        if not done:
            stack.append((node, above, part, over, True))
            stack += [(below, end, _Part(), part, False) for _, below in node.branches.items()]
            continue
        if node.ends:
            own = _Part()
            own.low, own.high, own.conv = node.ends[0], node.ends[-1], min(convs[r] for r in node.ends)
            part.add(own)
        key, rows = keys[part.low], part.high - part.low + 1
        for depth in range(end // WIDTH, above // WIDTH, -1):
            ends = [convs[r] for r in node.ends] if depth * WIDTH == end else []
            size = sizes[part.low][depth - 1] if depth else 0
            new = {"depth": depth, "conv_id": part.conv, "n_convs": rows, "n_children": part.tops, "ends": ",".join(map(str, ends))}
            if part.low == 0 or part.high == len(keys) - 1:
                new |= {"path": key[: depth * WIDTH], "n_leaves": part.leaves, "saved_bytes": part.saved, "bytes": size, "first_end": ends[0] if ends else None}
                for child in part.open:
                    found[child]["parent"] = new["path"]
                part.tops = part.leaves = part.saved = 0
                part.open = []
            else:
                new |= {"n_leaves": part.leaves or 1, "saved_bytes": part.saved + (rows - 1) * size}
                new["ends"] = hashlib.sha256(new["ends"].encode()).hexdigest()
                for child in part.open:
                    found[child]["parent_conv_id"] = part.conv
                part.tops, part.leaves, part.saved, part.open = 1, new["n_leaves"], new["saved_bytes"], [len(found)]
            found.append(new)
        if over is not None:
            over.add(part)
    return found


def _nodes(schema: pa.Schema):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, keys, convs, sizes = None, [], [], []
        for batch in batches:
            for conv, ids, bytes_ in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "sizes")), strict=True):
                key = b"".join(ids)
                if root is None:
                    root = Node(key, [0])
                else:
                    root.insert(key, len(keys))
                keys.append(key)
                convs.append(conv)
                sizes.append(bytes_)
        if root is not None:
            yield from pa.Table.from_pylist(_trie(root, keys, convs, sizes), schema=schema).to_batches(max_chunksize=10_000)

    return nodes


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each path's lists of conversations, which come one after another."""
    path, digest = None, None
    for batch in batches:
        done = []
        for new, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if new != path:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = new, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.record_batch({"path": pa.array([p for p, _ in done], pa.binary()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
    if digest:
        yield pa.record_batch({"path": pa.array([path], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, digests of its turns (``ids``) and their text's bytes (``sizes``).

    Turns are ordered by ``turn``, null first; of several with one number the order is fixed but arbitrary. Null
    roles and texts are empty. Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", F.substring(digest, 1, WIDTH).alias("id"), F.octet_length(text).alias("size"))
    turns = F.sort_array(F.collect_list(turn))
    return conversations.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns")).select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """Trie of the turns of conversations, given as ``conv_id, ids, sizes`` (see ``turns_in_order``).

    Each distinct sequence of first turns is a node, down from the root without a turn. Conversations that start
    with it are its members. Returns ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``
    (null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, the node itself included), ``saved_bytes`` (over the subtree, bytes of each node's last text for
    every member but one) and ``ends_sha256`` (hash of the ids of members that end here, in ascending order,
    joined by commas). Conversations without turns are members of the root; an empty table gives no rows.

    A conversation's digests must fit into a task's memory. Ids that occur twice are two conversations.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    conversations = save_work(conversations.select("conv_id", "ids", "sizes"))
    ranges = (conversations.agg(F.sum(F.size("ids") + 1)).first()[0] or 0) // RANGE_TURNS + 1
    order = ["ids", "conv_id"]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in NODES.split(", "))])
    nodes = save_work(conversations.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_nodes(schema), NODES))

    rim = nodes.filter("path is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = rim.groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"), *sums)
    above = F.expr(f"substring(path, 1, {WIDTH} * (depth - 1))")
    merged = save_work(merged.withColumn("above", F.when(F.col("depth") > 0, above)))
    below = merged.filter("depth > 0").groupBy(F.col("above").alias("path")).agg(F.count("*").alias("rims"))
    whole = merged.join(below, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("rims", F.lit(0)))
    own_leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    shares = whole.select(
        F.explode(F.expr(f"transform(sequence(0, depth), d -> substring(path, 1, {WIDTH} * d))")).alias("path"),
        (F.col("n_leaves") + own_leaf).alias("n_leaves"), (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    subtrees = shares.groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    ends = rim.filter("ends != ''").select("path", "first_end", "ends").repartition("path").sortWithinPartitions("path", "first_end")
    ends = ends.mapInArrow(_hashed, "path binary, ends_sha256 string")
    parents = merged.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    top = (
        whole.drop("n_leaves", "saved_bytes").join(subtrees, "path").join(parents, "above", "left").join(ends, "path", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    )
    inner = nodes.filter("path is null").withColumnRenamed("ends", "ends_sha256")
    under_rim = inner.filter("parent is not null").drop("parent_conv_id").join(parents.withColumnRenamed("above", "parent"), "parent")
    return top.select(columns).unionByName(inner.filter("parent is null").select(columns)).unionByName(under_rim.select(columns))


def with_borrowed_beginnings(conversations: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Conversations that begin with turns of the first of their family, as regenerated answers do.

    Conversation c keeps its own turns after its first h, and takes the first h of conversation c - c % ``family``,
    or all of them if it has fewer; h is the unsigned crc32 of c in decimal digits, modulo ``most``.
    """
    heads = conversations.select(F.col("conv_id").alias("first"), F.slice("ids", 1, most).alias("head_ids"), F.slice("sizes", 1, most).alias("head_sizes"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    together = conversations.withColumn("first", F.col("conv_id") - F.col("conv_id") % family).withColumn("h", taken).join(heads, "first", "left")

    def rebuilt(head, own):
        return F.concat(F.coalesce(F.slice(head, F.lit(1), F.col("h")), F.slice(own, 1, 0)), F.slice(own, F.col("h") + 1, F.size(own)))

    return together.select("conv_id", rebuilt("head_ids", "ids").alias("ids"), rebuilt("head_sizes", "sizes").alias("sizes"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of all conversations after each has borrowed its beginning."""
    turns = save_work(turns_in_order(spark.read.parquet(f"{folder}/conversations.parquet")))
    return shared_beginnings(with_borrowed_beginnings(turns)).withColumnRenamed("saved_bytes", "saved_tokens")
