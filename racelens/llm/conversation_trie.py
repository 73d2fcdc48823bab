"""Trie of the openings that conversations share, with totals over each node's subtree.

A node stands for the first turns of a conversation; all conversations that start with them are its members.
What is known of a subtree is worked out by time-forward processing: nodes are sorted
from the deepest level up, and each passes its totals to its parent through a priority queue, from which the
parent takes them when its turn comes.  The sorting is Spark's, which spills to disk.

The trie is cut into shards for this.  A node with many members belongs to the top; every subtree below the top is a shard
of its own, and after all shards the top receives their roots' totals and is worked through in the same way.  Both the
size of a shard and that of the top are bounded, see ``SHARD_CONVS`` and ``SHARDS``, and so is a queue.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.common import stored

# A subtree of at most this many conversations is a shard, or of one part in SHARDS of all conversations, if that is more.
# The top then has at most SHARDS nodes a level.
SHARD_CONVS = 1000
SHARDS = 100_000

_DIGEST = 16
_ROOT = bytes(_DIGEST)
_NODE, _PARENT = ["node_a", "node_b"], ["parent_a", "parent_b"]
_PATHS = "conv_id bigint, depth bigint, node_a bigint, node_b bigint, parent_a bigint, parent_b bigint, n_bytes bigint, last boolean"
_TOTALS = "node_a bigint, node_b bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The nodes that each conversation passes, from the root on.

    A node is known by a digest of 128 bits of all turns up to it.  Conversations stream through in order, so that a very
    long one needs no more memory than others.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    said = F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256)
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", F.unhex(F.substring(said, 1, 2 * _DIGEST)).alias("said"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            conv_ids, depths, nodes, parents, sizes, last = zip(*rows)
            keys = [np.frombuffer(b"".join(side), "<i8").reshape(-1, 2).T for side in (nodes, parents)]
            return pa.RecordBatch.from_arrays(
                [pa.array(conv_ids, pa.int64()), pa.array(depths, pa.int64()), *(pa.array(k) for side in keys for k in side),
                 pa.array(sizes, pa.int64()), pa.array(last, pa.bool_())],
                names=["conv_id", "depth", *_NODE, *_PARENT, "n_bytes", "last"])

        # The latest node is held back until it is known whether its conversation goes on.
        held = None
        for batch in batches:
            found = []
            for conv_id, said, n_bytes in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "said", "n_bytes"))):
                if held is None or held[0] != conv_id:
                    if held:
                        found.append((*held, True))
                    held = (conv_id, 0, _ROOT, _ROOT, 0)
                if said is not None:
                    found.append((*held, False))
                    held = (conv_id, held[1] + 1, hashlib.sha256(held[2] + said).digest()[:_DIGEST], held[2], n_bytes)
            if found:
                yield packed(found)
        if held:
            yield packed([(*held, True)])

    ordered = (rows.where("conv_id IS NOT NULL").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("said").isNotNull(), F.asc_nulls_first("turn"), "said"))
    return stored(ordered.select("conv_id", "said", "n_bytes").mapInArrow(follow, _PATHS), "conversation-paths")


def _pass_totals(nodes: DataFrame) -> DataFrame:
    """Totals of each node's subtree, for ``nodes`` that hold whole shards.

    ``children``, ``leaves`` and ``saved`` are what a node has received from other shards.
    """
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, queue = None, []
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            totals = []
            for *key, is_root, depth, conv_id, parent, own, children, leaves, saved in zip(*(columns[name] for name in (
                    "shard_a", "shard_b", "is_root", "depth", "conv_id", "parent_conv_id", "own", "children", "leaves", "saved"))):
                if key != shard:
                    shard, queue = key, []
                saved += own
                while queue and queue[0][:2] == (-depth, conv_id):
                    _, _, more_leaves, more_saved = heappop(queue)
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                totals.append((children, leaves, saved))
                if not is_root:
                    heappush(queue, (1 - depth, parent, leaves, saved))
            kept = batch.select([*_NODE, "conv_id", "depth", "parent_conv_id", "n_convs"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(side, pa.int64()) for side in zip(*totals))],
                                             names=[*kept.schema.names, "n_children", "n_leaves", "saved_tokens"])

    ordered = nodes.sortWithinPartitions("shard_a", "shard_b", F.desc("depth"), "conv_id")
    return ordered.mapInArrow(forward, _TOTALS)


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, in order and joined by commas.

    The ids of a node stream through one task, since a SHA-256 can only be taken in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(done: list[tuple]) -> pa.RecordBatch:
            a, b, digests = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests)],
                                              names=[*_NODE, "ends_sha256"])

        node, digest_so_far = None, None
        for batch in batches:
            done = []
            rows: Iterable[tuple] = zip(*(batch.column(name).to_pylist() for name in (*_NODE, "conv_id")))
            for key, members in groupby(rows, lambda row: row[:2]):
                listed = ",".join(str(conv_id) for *_, conv_id in members).encode()
                if key == node:
                    digest_so_far.update(b"," + listed)
                    continue
                if node:
                    done.append((*node, digest_so_far.hexdigest()))
                node, digest_so_far = key, hashlib.sha256(listed)
            if done:
                yield packed(done)
        if node:
            yield packed([(*node, digest_so_far.hexdigest())])

    ends = paths.where("last").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    return ends.mapInArrow(digest, "node_a bigint, node_b bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest member, ``depth`` the number of turns up to the node, ``parent_conv_id`` the parent's
    smallest member (null for the root), ``n_convs`` the number of members, ``n_children`` that of next turns and ``n_leaves``
    that of nodes without children in the subtree, the node included.  ``saved_tokens`` adds up, over the subtree, the UTF-8
    bytes of each node's last text for every member but one: what keeping shared openings once saves.  ``ends_sha256`` is the
    digest of the ids of the members that end at the node.

    Turns count in order of ``turn``, null first; equal ones in a fixed order of their own, and repeated rows count as
    turns.  A null role or text is empty.  Rows without a conv_id are no conversation.  ``ids(conv_id)`` can name
    conversations without turns, which end at the root.  Other columns are ignored.  No conversations give no nodes.
    """
    paths = _paths(turns, ids)
    nodes = stored(paths.groupBy(*_NODE).agg(
        F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in ("conv_id", "depth", "n_bytes", *_PARENT))),
        "conversation-nodes")
    n_convs = paths.where("depth = 0").count()
    most = max(SHARD_CONVS, n_convs // SHARDS)
    top = F.broadcast(nodes.where(F.col("n_convs") > most).select(*_NODE))
    below_top = paths.where("depth > 0").join(top.toDF(*_PARENT), _PARENT, "left_semi").join(top, _NODE, "left_anti")
    if n_convs <= most:
        below_top = paths.where("depth = 0")
    # Each conversation leaves the top at one node, the root of the shard that holds the rest of its path.
    shards = below_top.select("conv_id", *(F.col(name).alias(name.replace("node", "shard")) for name in _NODE))
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(_NODE, _PARENT)), F.col("conv_id").alias("parent_conv_id"))
    is_node = F.col("depth") > 0
    named = nodes.join(parents, _PARENT).select(
        *_NODE, "depth", "conv_id", "n_convs", F.when(is_node, F.col("parent_conv_id")).alias("parent_conv_id"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own"))
    nothing = [F.lit(0).cast("bigint").alias(name) for name in ("children", "leaves", "saved")]
    lower = named.where(F.col("n_convs") <= most).join(shards, "conv_id").withColumn(
        "is_root", (F.col("node_a") == F.col("shard_a")) & (F.col("node_b") == F.col("shard_b")))
    in_shards = _pass_totals(lower.select("*", *nothing).repartition("shard_a", "shard_b"))
    if n_convs > most:
        in_shards = stored(in_shards, "conversation-shards")
        upper = named.where(F.col("n_convs") > most)
        to_top = (in_shards.join(F.broadcast(upper.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))),
                                 ["parent_conv_id", "depth"], "left_semi")
                  .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                  .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
        received = upper.join(to_top, ["conv_id", "depth"], "left").fillna(0, ["children", "leaves", "saved"])
        one_shard = received.select("*", (~is_node).alias("is_root"), *(F.lit(0).alias(name) for name in ("shard_a", "shard_b")))
        in_shards = in_shards.unionAll(_pass_totals(one_shard.coalesce(1)))
    return in_shards.join(_end_digests(paths), _NODE, "left").drop(*_NODE).fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
