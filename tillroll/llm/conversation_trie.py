"""Which openings conversations share: their prefix trie, built as a burst trie.

A node is a sequence of first turns (role and text); its members are the
conversations that start with it.  Texts never move: a turn becomes a 16-byte
fingerprint, and a node the fingerprint of its parent's and its last turn's.
Conversations with equal turns are counted first, so a crowd of copies is one
sequence from then on.

The sequences start in one container under the root.  A container with too many
turns bursts: its top becomes a trie head, and its sequences go on to containers
by their next turn.  Shards then hold the remaining containers; each container
is sorted and swept once, which yields its nodes with all totals of their
subtrees.  Heads add up what the containers below them report.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import saved, small

# A container bursts above so many turns, unless it holds a single sequence.
CONTAINER_TURNS = 4096
SHARD_CONTAINERS = 8
NO_ENDS = hashlib.sha256().hexdigest()

_PATH = "conv_id bigint, path binary, sizes array<bigint>"
_PIECE = "path binary, sizes array<bigint>, first bigint, n bigint, ids string"
_SEQUENCE = "path binary, sizes array<bigint>, conv_id bigint, n_ends bigint, ends_sha256 string"
_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                   ("is_node", pa.bool_()), ("above", pa.list_(pa.struct([("node", pa.binary()), ("size", pa.int64())])))])
_NODE_ROWS = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
              "ends_sha256 string, is_node boolean, above array<struct<node:binary,size:bigint>>")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's nodes below the root, 16 bytes each, and the sizes of their last texts.

    A conversation's turns are gathered as fingerprints, 40 bytes for a turn however long its text.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    listed = (turns.where("conv_id IS NOT NULL")
              .select("conv_id", F.struct("turn", F.unhex(F.substring(digest, 1, 32)).alias("id"), F.octet_length(text).cast("bigint").alias("size")).alias("one"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")))
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(listed, "conv_id", "left")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids in batch.column("ids").to_pylist():
                node, path = b"", bytearray()
                for turn in ids or ():
                    node = hashlib.blake2b(node + turn, digest_size=16).digest()
                    path += node
                found.append(bytes(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, pa.binary()), batch.column("sizes")],
                                             names=["conv_id", "path", "sizes"])

    nothing = F.array().cast("array<bigint>")
    return listed.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turns.id").alias("ids"),
                         F.coalesce("turns.size", nothing).alias("sizes")).mapInArrow(chain, _PATH)


def distinct_sequences(found: DataFrame) -> DataFrame:
    """Each sequence of turns that conversations consist of: their number, the smallest, and a digest of all in order.

    Identifiers are joined to long texts by many tasks at once, each with a range of them, so that the
    one task which must digest a sequence's copies in order reads a row for thousands of them.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for path, sizes, key in zip(*(batch.column(name) for name in ("path", "sizes", "conv_id"))):
                if not pieces or pieces[-1][0] != path.as_py():
                    pieces.append((path.as_py(), sizes.as_py(), []))
                pieces[-1][2].append(key.as_py())
            columns = [pa.array([piece[0] for piece in pieces], pa.binary()), pa.array([piece[1] for piece in pieces], pa.list_(pa.int64())),
                       pa.array([piece[2][0] for piece in pieces], pa.int64()), pa.array([len(piece[2]) for piece in pieces], pa.int64()),
                       pa.array([",".join(map(str, piece[2])) for piece in pieces], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "sizes", "first", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip((*last, sha.hexdigest()), (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()))],
                names=["path", "sizes", "conv_id", "n_ends", "ends_sha256"])

        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if last and last[0] == piece["path"]:
                    sha.update(b"," + piece["ids"].encode())
                    last[3] += piece["n"]
                    continue
                if last:
                    done.append(row())
                last, sha = [piece["path"], piece["sizes"], piece["first"], piece["n"]], hashlib.sha256(piece["ids"].encode())
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if last:
            yield row()

    pieces = found.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(join, _PIECE)
    return pieces.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, _SEQUENCE)


def burst(sequences: DataFrame, most: int) -> DataFrame:
    """``path, cut``: the depth at which each sequence's container starts, everything above being trie heads.

    Each round bursts through twice as many levels as the one before, so a long
    shared opening takes few rounds.  A sequence that ends at a head is in no
    container; its ``cut`` is larger than its number of turns.
    """
    waiting = sequences.select("path", (F.length("path") / 16).cast("int").alias("turns"))
    settled, level, levels = [], 0, 1
    while True:
        below = level + levels
        depths = F.sequence(F.lit(level), F.least("turns", F.lit(below - 1)))
        nodes = F.transform(depths, lambda depth: F.struct(depth.alias("depth"), F.when(depth == 0, F.lit(b"")).otherwise(
            F.substring("path", 16 * depth - 15, F.lit(16))).alias("node")))
        steps = waiting.select("path", "turns", F.explode(nodes).alias("step")).select("path", "turns", "step.*")
        heads = saved(steps.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.col("turns") - F.col("depth")).alias("held"))
                      .where((F.col("n") > 1) & (F.col("held") > most)).select("node"), "trie-heads")
        passed = steps.join(small(heads), "node", "left_semi").groupBy("path").agg(F.count("*").alias("passed"))
        now = saved(waiting.join(passed, "path", "left")
                    .select("path", "turns", (F.lit(level) + F.coalesce("passed", F.lit(0))).cast("int").alias("cut")), "trie-cuts")
        through = (F.col("cut") == below) & (F.col("turns") >= below)
        settled.append(now.where(~through).select("path", "cut"))
        waiting = now.where(through).select("path", "turns")
        if waiting.isEmpty():
            break
        level, levels = below, levels * 2
    cuts = settled[0]
    for more in settled[1:]:
        cuts = cuts.unionByName(more)
    return cuts


@dataclass(slots=True)
class Node:
    """A node whose subtree is not complete yet."""

    id: bytes
    depth: int
    size: int
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    children: list[int] = field(default_factory=list)


def sweep(shard: pa.Table) -> pa.Table:
    """All nodes of a shard's containers, and a row for each sequence that ends at a head.

    The topmost node of a container lists the heads above it.
    """
    rows: list[dict] = []
    stack: list[Node] = []
    container, above = None, []

    def close(keep: int) -> None:
        """Complete the nodes of the stack but for the first ``keep``."""
        while len(stack) > keep:
            node = stack.pop()
            node.saved += (node.n_convs - 1) * node.size
            node.n_leaves = node.n_leaves or 1
            for child in node.children:
                rows[child]["parent_conv_id"] = node.conv_id
            rows.append({"conv_id": node.conv_id, "depth": node.depth, "parent_conv_id": None, "n_convs": node.n_convs,
                         "n_children": len(node.children), "n_leaves": node.n_leaves, "saved_tokens": node.saved, "ends_sha256": node.ends,
                         "is_node": True, "above": None if stack else above})
            if stack:
                parent = stack[-1]
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
                parent.children.append(len(rows) - 1)

    for row in shard.sort_by("path").to_pylist():
        path, sizes, cut = row["path"], [0, *row["sizes"]], row["cut"]
        ids = [b"", *(path[place:place + 16] for place in range(0, len(path), 16))]
        heads = [{"node": node, "size": size} for node, size in zip(ids[:cut], sizes)]
        if cut == len(ids):
            rows.append({"conv_id": row["conv_id"], "depth": cut - 1, "n_convs": row["n_ends"], "n_leaves": 0, "saved_tokens": 0,
                         "ends_sha256": row["ends_sha256"], "is_node": False, "above": heads})
            continue
        if container != (cut, ids[cut]):
            close(0)
            container, above = (cut, ids[cut]), heads
        keep = 0
        while keep < len(stack) and stack[keep].id == ids[cut + keep]:
            keep += 1
        close(keep)
        stack.extend(Node(ids[depth], depth, sizes[depth]) for depth in range(cut + keep, len(ids)))
        # Sorted by path, a sequence comes before those that go on from it.
        last = stack[-1]
        last.conv_id, last.n_convs, last.ends = row["conv_id"], row["n_ends"], row["ends_sha256"]
    close(0)
    return pa.Table.from_pylist(rows, schema=_NODE)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each node of the prefix trie of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists every
    ``conv_id`` if some have no turns.  Turns are taken in order of ``turn``,
    null first; repeated turn numbers all count, in an order of their own that
    is the same for equal turns.  A null role or text is empty; rows without a
    ``conv_id`` belong to no conversation.  Other columns are not read.  No
    conversations give no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (the parent's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (over the subtree, the bytes of each last text times its
    members but one: what a shared prefix cache saves) and ``ends_sha256`` (a
    digest of the members that end there).
    """
    sequences = saved(distinct_sequences(saved(paths(turns, conversations), "conversation-paths")), "turn-sequences")
    total = sequences.agg(F.sum(F.length("path") / 16 + 1)).first()[0] or 0
    shards = math.ceil(total / (SHARD_CONTAINERS * most)) or 1
    container = F.when(F.col("cut") > 0, F.substring("path", 16 * F.col("cut") - 15, F.lit(16))).otherwise(F.lit(b""))
    nodes = saved(sequences.join(burst(sequences, most), "path").withColumn("shard", F.pmod(F.xxhash64(container), F.lit(shards)))
                  .groupBy("shard").applyInArrow(sweep, _NODE_ROWS), "trie-nodes")

    reports = nodes.where("above IS NOT NULL").select("*", F.posexplode("above").alias("at", "head"))
    last = F.col("at") == F.size("above") - 1
    heads = saved(reports.groupBy("at", F.col("head.node").alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.count_if(last & F.col("is_node")).alias("tops"), F.max("head.size").alias("size"),
        F.max(F.when(last & ~F.col("is_node"), F.col("ends_sha256"))).alias("ends"),
        F.first(F.slice("above", F.lit(1), F.col("at") + 1)).alias("chain")), "trie-head-totals")
    own = (heads.select("at", ((F.col("n_convs") - 1) * F.col("size")).alias("own"), F.posexplode("chain").alias("up", "head"))
           .groupBy(F.col("head.node").alias("node")).agg(F.sum("own").alias("own"), F.count_if(F.col("up") == F.col("at") - 1).alias("heads")))
    upper = heads.join(own, "node").select(
        "conv_id", F.col("at").cast("bigint").alias("depth"), "n_convs", (F.col("tops") + F.col("heads")).alias("n_children"), "n_leaves",
        (F.col("below") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
        F.get("chain.node", F.col("at") - 1).alias("node"))
    columns = [name for name in _NODE.names if name not in ("parent_conv_id", "is_node", "above")]
    tops = nodes.where("is_node AND above IS NOT NULL").select(*columns, F.get("above.node", F.size("above") - 1).alias("node"))
    parents = heads.select("node", F.col("conv_id").alias("parent_conv_id"))
    linked = upper.unionByName(tops).join(small(parents), "node", "left")
    order = ["conv_id", "depth", "parent_conv_id", *columns[2:]]
    return nodes.where("above IS NULL").select(*order).unionByName(linked.select(*order))
