"""The tree of conversations that begin alike, from digests of blocks of turns.

Every distinct beginning of a conversation is a node. Conversations are first grouped by
the digests of whole blocks of turns. Where all conversations that reach a block go through
the same turns, its nodes are known at once; only blocks where they part are compared turn
by turn, and then once for each distinct block, not for each conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.storage import saved

#: Nodes in a block.
BLOCK_TURNS = 4
#: The node of the empty beginning.
ROOT = bytes(16)

_BLOCKS = "conv_id long, start long, above binary, nodes array<binary>, bytes array<long>, last boolean"


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of each conversation from its turns (conv_id, role, text), which follow each other.

    A node is a digest of all turns up to it. The first node of the first block is the root.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, start, above, nodes, sizes, done = None, 0, b"", [], [], []

        def end(last: bool) -> None:
            done.append({"conv_id": conversation, "start": start, "above": above, "nodes": nodes, "bytes": sizes, "last": last})

        for batch in batches:
            roles, texts = (batch.column(i).cast(pa.binary()).to_pylist() for i in (1, 2))
            for i, role, text in zip(batch.column(0).to_pylist(), roles, texts, strict=True):
                if i != conversation:
                    if nodes:
                        end(last=True)
                    conversation, start, above, nodes, sizes = i, 0, b"", [ROOT], [0]
                if len(nodes) == size:
                    end(last=False)
                    start, above, nodes, sizes = start + size, nodes[-1], [], []
                before = nodes[-1] if nodes else above
                nodes.append(blake2b(before + len(role).to_bytes(8) + role + text, digest_size=16).digest())
                sizes.append(len(text))
            if done:
                yield pa.RecordBatch.from_pylist(done, _SCHEMA)
                done.clear()
        if nodes:
            end(last=True)
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)

    return work


_SCHEMA = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("above", pa.binary()), ("nodes", pa.list_(pa.binary())),
                     ("bytes", pa.list_(pa.int64())), ("last", pa.bool_())])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node (node, conv_id), in order, as text: one row for a node in a batch."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        cuts = [0, *(i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]), len(nodes)]
        runs = [(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]
        yield pa.record_batch({"node": pa.array([nodes[a] for a, _ in runs], pa.binary()),
                               "first": pa.array([ids[a] for a, _ in runs], pa.int64()),
                               "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())})


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts (node, first, ids), joined by commas; a node's rows follow each other."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for this, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if this == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = this, sha256()
            digest.update(ids.encode())
        yield pa.record_batch({"node": pa.array([x for x, _ in done], pa.binary()), "ends_sha256": pa.array([x for _, x in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", block: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of conversations: (id_col, depth, parent_<id_col>, n_convs,
    n_children, n_leaves, saved_bytes, ends_sha256).

    A node stands for its first ``depth`` turns, compared by role and text. ``n_convs``
    conversations begin with them; ``id_col`` is the smallest of those and, with the depth,
    names the node. ``n_leaves`` counts the nodes without children at or below it.
    ``saved_bytes`` is what storing each node's text once saves at and below it: the bytes of its
    last turn's text, times the conversations that share it less one. ``ends_sha256`` is the
    digest of the ids of the conversations that end there: ascending, joined by commas.

    Turns go by ``turn_col`` (nulls first), then by role and text, so that rows that share a
    turn have a fixed order; equal rows are turns of their own. A null role or text counts as
    empty, and rows without an id are left out. ``conversations`` may name ids without turns, which
    stand at the root. Without any conversation there are no rows. Other columns are ignored.

    A conversation's turns, and the ids that end at one node, pass through one task as a
    stream, as digests of sequences need; neither is held in memory.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), text(role_col).alias("role"),
                        text(text_col).alias("text")).filter("conv_id is not null")
    # By a hash of the id: Spark leaves out a repartition by a column that the parts of a union already have,
    # and may then merge the partitions of each part differently, which tears conversations apart.
    blocks = rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text").mapInArrow(_blocks(block), _BLOCKS)
    if conversations is not None:
        silent = conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null").distinct().join(
            rows.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit(b""), F.array(F.lit(ROOT)),
                                            F.array(F.lit(0).cast("long")), F.lit(True)))
    blocks = saved(blocks, "blocks")

    groups = saved(blocks.groupBy("start", "above", F.element_at("nodes", -1).alias("below")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("nodes").alias("nodes"),
        F.any_value("bytes").alias("bytes")), "groups")
    ways = groups.groupBy("above").agg((F.count("*") > 1).alias("parts"))
    steps = groups.join(ways, "above").select(
        "*", F.posexplode(F.arrays_zip(F.concat(F.array("above"), "nodes").alias("parent"), "nodes", "bytes")).alias("place", "step")
    ).filter("step.nodes is not null").select(
        F.col("step.nodes").alias("node"), F.col("step.parent").alias("parent"), (F.col("start") + F.col("place")).alias("depth"),
        F.col("step.bytes").alias("bytes"), "conv_id", "n_convs", "parts")
    same = [F.any_value(c).alias(c) for c in ("parent", "depth", "bytes")]
    refined = steps.filter("parts").groupBy("node").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = steps.filter("not parts").drop("parts").unionByName(refined)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")

    # Nodes with the same smallest member follow each other down to its last turn. What such a
    # line holds counts for its own nodes from there up, and as a whole for all nodes above it.
    lines = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"),
                                         F.count_if(F.col("n_children") == 0).alias("leaves"))
    over = F.least(F.size("nodes"), F.col("top") - F.col("start")).cast("int")
    passed = blocks.join(lines, "conv_id").filter("start < top").select(F.slice("nodes", F.lit(1), over).alias("nodes"), "saved", "leaves")
    passed = passed.groupBy(F.element_at("nodes", -1)).agg(F.any_value("nodes").alias("nodes"), F.sum("saved").alias("saved"),
                                                           F.sum("leaves").alias("leaves"))
    passed = passed.select(F.explode("nodes").alias("node"), "saved", "leaves").groupBy("node").agg(
        F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below"))

    ends = blocks.filter("last").select(F.element_at("nodes", -1).alias("node"), "conv_id")
    ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _join_ids, "node binary, first long, ids string")
    ends = ends.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest_ids, "node binary, ends_sha256 string")

    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = nodes.withColumn("own_saved", F.sum("saved").over(upward)).withColumn(
        "own_leaves", F.count_if(F.col("n_children") == 0).over(upward))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    return nodes.join(passed, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        F.col("conv_id").alias(id_col), "depth", F.col("parent_id").alias(f"parent_{id_col}"), "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
