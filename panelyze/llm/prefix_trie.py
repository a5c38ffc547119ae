"""A trie of conversations that begin alike.

Serving and training can reuse the work on a prefix that many conversations
share; the trie says which prefixes these are and how much each one saves.

It is a burst trie.  A container holds the rest of every conversation below one
trie head.  A container with too many different rests is burst: its head becomes
a node, and the rests go on to one container per next turn.  The containers left
are small; each is sorted and swept into nodes within one task.

Conversations may be of any length: they are cut into pieces of ``PIECE`` turns,
and a container's head is a digest of the pieces before.  Equal pieces below one
head are merged before they are moved, so a conversation with very many copies
is as cheap as a single one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.operators.ordering import running_totals
from panelyze.session import materialize

PIECE = 64
_ROOT = "root"
_HEADS_PER_LEVEL = 100_000

_NODE = ("key string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, last_bytes long, ends string")


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, id, bytes, length) for every turn; ``depth`` counts from 1 in the order of ``turn``.

    ``id`` is a digest of role and text, ``length`` the conversation's number of turns.

    Rows without a ``conv_id`` are left out.  A NULL turn comes first.  Equal turn numbers are ordered by role, then by
    the text's first hundred characters, then by digest; repeated rows all
    count.  A NULL role or text is an empty one.  Turns are numbered within
    slices of all rows, so a very long conversation is spread over tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 100).alias("start"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("id"),
        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).alias("one"))
    return running_totals(turns, ["turn", "role", "start", "id"], ["one"], group_by=["conv_id"], totals=True).select(
        "conv_id", F.col("cum_one").alias("depth"), "id", "bytes", F.col("total_one").alias("length"))


def _cut(turns: DataFrame) -> DataFrame:
    """Pieces of conversations: (conv_id, block, key, next, ids, sizes).

    ``key`` stands for all turns before the piece, ``next`` for those up to its
    end if the conversation goes on.
    """
    block = F.expr(f"greatest(depth - 1, 0) div {PIECE}")
    pieces = (turns.groupBy("conv_id", block.alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("depth", "id", "bytes"))).alias("turns"), F.first("length").alias("length"))
              .withColumn("turns", F.filter("turns", lambda t: t["depth"] > 0))
              .select("conv_id", "block", "length", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("sizes")))
    pieces = materialize(pieces, "conversation_pieces")
    short = pieces.where(F.col("length") <= PIECE).select(
        "conv_id", "block", F.lit(_ROOT).alias("key"), F.lit(None).cast("string").alias("next"), "ids", "sizes")
    # Digests of pieces and their places add up to a digest of everything before.
    halves = {f"d{i}": F.xxhash64(F.lit(i // 2), "block", "ids") for i in range(4)}
    halves = {c: F.shiftrightunsigned(h, 32) if c in ("d1", "d3") else h.bitwiseAND(0xFFFFFFFF) for c, h in halves.items()}
    long = running_totals(pieces.where(F.col("length") > PIECE).withColumns(halves), ["block"], list(halves), group_by=["conv_id"])
    before = F.md5(F.concat_ws(":", "block", *[F.col(f"cum_{c}") - F.col(c) for c in halves]))
    after = F.md5(F.concat_ws(":", F.col("block") + 1, *[f"cum_{c}" for c in halves]))
    return short.unionAll(long.select(
        "conv_id", "block", F.when(F.col("block") == 0, _ROOT).otherwise(before).alias("key"),
        F.when((F.col("block") + 1) * PIECE < F.col("length"), after).alias("next"), "ids", "sizes"))


def digest_members(members: DataFrame) -> DataFrame:
    """(piece, ends): SHA-256 of the comma-joined ascending ``conv_id`` of each ``piece``.

    Ids are joined to long strings in parallel; only these strings, not rows,
    reach the one task that must hash a piece from beginning to end.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, convs = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.r_[True, pieces[1:] != pieces[:-1]]) if len(pieces) else np.empty(0, int)
            texts = [",".join(map(str, part.tolist())) for part in np.split(convs, starts[1:])]
            yield pa.record_batch([pa.array(pieces[starts]), pa.array(convs[starts]), pa.array(texts[:len(starts)], pa.string())],
                                  names=["piece", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, state = None, hashlib.sha256()
        for batch in batches:
            out: list[tuple[str, str]] = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if name == piece:
                    state.update(b",")
                else:
                    if piece is not None:
                        out.append((piece, state.hexdigest()))
                    piece, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array([p for p, _ in out], pa.string()), pa.array([e for _, e in out], pa.string())],
                                  names=["piece", "ends"])
        if piece is not None:
            yield pa.record_batch([pa.array([piece]), pa.array([state.hexdigest()])], names=["piece", "ends"])

    counted = members.groupBy("piece").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    counted = materialize(counted, "conversation_ends")
    alone = counted.where("n = 1").select("piece", F.sha2(F.col("conv_id").cast("string"), 256).alias("ends"))
    several = members.join(counted.where("n > 1").select("piece"), "piece").select("piece", "conv_id")
    strings = (several.repartitionByRange("piece", "conv_id").sortWithinPartitions("piece", "conv_id")
               .mapInArrow(join, "piece string, first long, ids string"))
    return alone.unionAll(strings.repartition("piece").sortWithinPartitions("piece", "first")
                          .mapInArrow(digest, "piece string, ends string"))


def _sweep_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers, one depth at a time; heads carry their container's key."""
    n = table.num_rows
    ids = table["ids"].combine_chunks()
    lengths = np.diff(ids.offsets.to_numpy())
    place = np.repeat(np.arange(n), lengths), np.concatenate([np.arange(k) for k in lengths]) if n else np.empty(0, int)
    width = int(lengths.max(initial=0))
    codes, sizes = np.full((n, width), -1, np.int64), np.zeros((n, width), np.int64)
    codes[place] = pc.dictionary_encode(ids.flatten()).indices.to_numpy()
    sizes[place] = table["sizes"].combine_chunks().flatten().to_numpy()
    container = pc.dictionary_encode(table["key"].combine_chunks()).indices.to_numpy()
    order = np.lexsort((*codes.T[::-1], container))
    codes, sizes, lengths, container = codes[order], sizes[order], lengths[order], container[order]
    values = {c: table[c].to_numpy()[order] for c in
              ("conv_id", "depth", "n_convs", "last_bytes", "below_children", "below_leaves", "below_saved")}
    ends = table["ends"].to_numpy()[order]

    # A node begins at each row that differs from the one before within its first turns.
    new = np.r_[True, container[1:] != container[:-1]]
    levels = []
    above = np.zeros(n, int)
    for d in range(width + 1):
        if d:
            new = new | np.r_[True, codes[1:, d - 1] != codes[:-1, d - 1]]
        at = np.flatnonzero(new)
        real = lengths[at] >= d
        index = np.cumsum(real) - 1
        levels.append({"row": at[real], "above": above[at[real]],
                       "convs": np.add.reduceat(values["n_convs"], at)[real],
                       "conv": np.minimum.reduceat(values["conv_id"], at)[real],
                       "bytes": sizes[at[real], d - 1] if d else values["last_bytes"][at[real]]})
        above = index[np.cumsum(new) - 1]
    for d in range(width, -1, -1):
        level = levels[d]
        row = level["row"]
        here = lengths[row] == d  # the row ends at this node, and may go on in another container
        for c in ("children", "leaves", "saved"):
            level[c] = np.where(here, values[f"below_{c}"][row], 0)
        if d < width:
            below = levels[d + 1]
            np.add.at(level["children"], below["above"], 1)
            np.add.at(level["leaves"], below["above"], below["leaves"])
            np.add.at(level["saved"], below["above"], below["saved"])
        level["leaves"] = np.where(level["children"] == 0, 1, level["leaves"])
        level["saved"] = level["saved"] + (level["convs"] - 1) * level["bytes"]
        level["ends"] = np.where(here, ends[row], None)
    keys, parents = table["key"].take(pa.array(order)), table["parent"].take(pa.array(order))
    for d, level in enumerate(levels):
        row = level["row"]
        nothing = pa.nulls(len(row), pa.string())
        yield pa.record_batch([
            keys.take(pa.array(row)).combine_chunks() if d == 0 else nothing,
            parents.take(pa.array(row)).combine_chunks() if d == 0 else nothing,
            pa.array(level["conv"]), pa.array(values["depth"][row] + d),
            pa.array(levels[d - 1]["conv"][level["above"]]) if d else pa.nulls(len(row), pa.int64()),
            *[pa.array(level[c]) for c in ("convs", "children", "leaves", "saved", "bytes")],
            pa.array(level["ends"], pa.string())], names=[f.split()[0] for f in _NODE.split(", ")])


def _sweep(containers: DataFrame, batch_rows: int = 5_000) -> DataFrame:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < batch_rows:
                continue
            table = pa.Table.from_batches(held)
            last = pc.index(table["key"], table["key"][-1]).as_py()  # this container may go on
            if last:
                yield from _sweep_rows(table.slice(0, last))
            held = table.slice(last).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield from _sweep_rows(pa.Table.from_batches(held))

    return containers.repartition("key").sortWithinPartitions("key").mapInArrow(run, _NODE)


def _grow(pieces: DataFrame, capacity: int) -> DataFrame:
    """Nodes below every head in ``pieces``; heads are rows with a ``key``."""
    capacity = max(capacity, pieces.count() // _HEADS_PER_LEVEL)  # so that few enough burst to be sent to every task
    level = pieces.withColumns({"parent": F.lit(None).cast("string"), "last_bytes": F.lit(0).cast("long")})
    settled, burst_heads = [], []
    while True:
        full = materialize(level.groupBy("key").count().where(F.col("count") > capacity).select("key"), "full_containers")
        if full.isEmpty():
            settled.append(level)
            break
        settled.append(level.join(F.broadcast(full), "key", "left_anti").select(*level.columns))
        burst = level.join(F.broadcast(full), "key", "left_semi").select(*level.columns)
        ended = F.size("ids") == 0  # one row at most: it ends at the head
        burst_heads.append(materialize(burst.groupBy("key").agg(
            *[F.first(c).alias(c) for c in ("parent", "depth", "last_bytes")],
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max(F.when(ended, F.col("ends"))).alias("ends"),
            *[F.sum(F.when(ended, F.col(c)).otherwise(0)).alias(c) for c in ("below_children", "below_leaves", "below_saved")]),
            "burst_heads"))
        level = materialize(burst.where(~ended).withColumns({
            "parent": F.col("key"), "key": F.md5(F.concat(F.col("key").cast("binary"), F.col("ids")[0])),
            "depth": F.col("depth") + 1, "last_bytes": F.col("sizes")[0],
            "ids": F.expr("slice(ids, 2, size(ids))"), "sizes": F.expr("slice(sizes, 2, size(sizes))")}), "burst_containers")
    containers = settled[0]
    for more in settled[1:]:
        containers = containers.unionByName(more)
    nodes = materialize(_sweep(containers), "trie_nodes")
    if not burst_heads:
        return nodes
    tops = nodes.where("parent IS NOT NULL")
    done = None
    for heads in reversed(burst_heads):
        # Children of this level's heads are tops of containers, or heads burst one level below.
        children = tops if done is None else tops.unionByName(done)
        sums = children.groupBy(F.col("parent").alias("key")).agg(
            F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        finished = materialize(heads.join(sums, "key").selectExpr(
            "key", "parent", "conv_id", "depth", "CAST(NULL AS bigint) AS parent_conv_id", "n_convs",
            "c + below_children AS n_children", "l + below_leaves AS n_leaves",
            "s + below_saved + (n_convs - 1) * last_bytes AS saved_tokens", "last_bytes", "ends"), "burst_nodes")
        done = finished
        nodes = nodes.unionByName(finished)
    names = burst_heads[0].select("key", "conv_id")
    for heads in burst_heads[1:]:
        names = names.unionAll(heads.select("key", "conv_id"))
    above = F.broadcast(names.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    return nodes.join(above, "parent", "left").select(
        *[F.coalesce("parent_conv_id", "above").alias(c) if c == "parent_conv_id" else F.col(c) for c in nodes.columns])


def prefix_trie(turns: DataFrame, capacity: int = 2_000) -> DataFrame:
    """One row per trie node over ``turns`` (conv_id, depth, id, bytes, length).

    A node is named by its smallest conversation and its depth.  It counts its
    conversations, children and the leaves below, the bytes that its subtree
    saves if shared turns are kept once, and digests the conversations that end
    at it.  No turns at all give an empty table.  A conversation without turns,
    which ends at the root, is a row with ``depth`` and ``length`` 0.
    """
    pieces = materialize(_cut(turns), "keyed_pieces")
    piece = F.md5(F.concat_ws(":", "key", F.transform("ids", F.hex)))
    named = pieces.withColumn("piece", piece)
    ends = digest_members(named.where("next IS NULL").select("piece", "conv_id"))
    merged = (named.groupBy("piece").agg(
        *[F.first(c).alias(c) for c in ("key", "block", "ids", "sizes")], F.max("next").alias("next"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .join(ends, "piece", "left")
        .select("key", "conv_id", (F.col("block") * PIECE).alias("depth"), "ids", "sizes", "n_convs", "ends", "next"))
    merged = materialize(merged, "merged_pieces")
    nothing = {c: F.lit(0).cast("long") for c in ("below_leaves", "below_saved")}
    later = merged.where("depth > 0")
    if later.isEmpty():
        whole = merged.withColumns({**nothing, "below_children": F.lit(0).cast("long")})
    else:
        goes_on = F.col("next").isNotNull().cast("long")
        heads = (_grow(later.withColumns({**nothing, "below_children": goes_on}).drop("next"), capacity)
                 .where("key IS NOT NULL AND parent IS NULL"))
        heads = materialize(heads.select("key", "conv_id", "n_children", "n_leaves", "saved_tokens"), "piece_heads")
        # A container's total belongs to its smallest conversation.  Everything below a head is what
        # its conversations own from there on, summed along each one from its end.
        owned = (pieces.where("block > 0").select("conv_id", "block", "key")
                 .join(heads.drop("n_children"), ["key", "conv_id"], "left").fillna(0, ["n_leaves", "saved_tokens"]))
        below = (running_totals(owned, ["block"], ["n_leaves", "saved_tokens"], group_by=["conv_id"], descending=True)
                 .groupBy(F.col("key").alias("next"))
                 .agg(F.sum("cum_n_leaves").alias("below_leaves"), F.sum("cum_saved_tokens").alias("below_saved"))
                 .join(heads.select(F.col("key").alias("next"), F.col("n_children").alias("below_children")), "next"))
        whole = merged.join(below, "next", "left").fillna(0, ["below_leaves", "below_saved", "below_children"])
    nodes = _grow(materialize(whole.drop("next"), "whole_pieces"), capacity)
    return (nodes.where("key IS NULL OR parent IS NOT NULL OR depth = 0")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
