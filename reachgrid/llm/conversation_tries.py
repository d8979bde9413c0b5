"""Prefix trie of conversations: which openings they share, and how many tokens that saves.

A conversation is the sequence of its turns, each a role and a text. The trie is built by
bursting. At first one container below the root holds all sequences. Containers with too
many are burst: the turns that all of their sequences share become nodes, and the rest moves to
containers below them, one for each next turn. When every container is small, each is sorted
and swept into nodes by one task. The nodes above the containers are summed from these.

Equal conversations are one sequence with a count, however many there are. Their identifiers
are sorted in pieces by many tasks, and the digest over them is taken piece by piece.

Defined results: a null role or text is empty. Turns are ordered by number, null first; turns of
equal number by a hash of what they say, so repeated turns stay. Rows without a conversation
are left out. Without conversations there are no nodes, not even a root. Sequences are told apart
by 64-bit hashes. A conversation's turn hashes have to fit in memory, its texts needn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch
from reachgrid.llm.words import mixed

ROOT = 0
#: Identifiers in one piece of a digest's text.
_PIECE = 1 << 16
_NOBODY = sha256(b"").hexdigest()
_PATH = "path array<long>, words array<long>"
_NODES = ("node long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, above array<long>, above_words array<long>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of an array<long> column."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path``: one hash for each prefix of a conversation, the last of which names the whole ``sequence``."""
    for batch in batches:
        offsets, ids = _flat(batch.column("ids"))
        length = np.diff(offsets)
        place = (np.arange(len(ids)) - np.repeat(offsets[:-1], length)).astype(np.uint64)
        total = np.append(np.uint64(0), np.cumsum(mixed(ids.view(np.uint64) ^ mixed(place + np.uint64(1)))))
        path = mixed(total[1:] - np.repeat(total[offsets[:-1]], length)).view(np.int64)
        sequence = np.full(len(length), ROOT, np.int64)
        sequence[length > 0] = path[offsets[1:][length > 0] - 1]
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), "sequence": pa.array(sequence),
            "path": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(path)), "words": batch.column("words")})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of conversations with the same sequence: their number, their smallest identifier and all identifiers as text."""
    for batch in batches:
        sequence, conv = (batch.column(c).to_numpy() for c in ("sequence", "conv_id"))
        starts = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1])) if len(batch) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(batch))
        at = np.concatenate([np.arange(a, b, _PIECE) for a, b in zip(starts, ends, strict=False)]).astype(np.int64) if len(starts) else starts
        upto = np.append(at[1:], len(batch))
        texts = [",".join(map(str, conv[a:b])) for a, b in zip(at, upto, strict=False)]
        yield pa.RecordBatch.from_pydict({
            "sequence": pa.array(sequence[at]), "conv_id": pa.array(conv[at]), "n": pa.array((upto - at)[: len(at)]), "ids": pa.array(texts, pa.string()),
            "path": batch.column("path").take(pa.array(at)), "words": batch.column("words").take(pa.array(at))})


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence from its sorted pieces, with the digest of all identifiers."""
    last = None

    def closed(row):
        return {**row, "ends": row["ends"].hexdigest()}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ids = row.pop("ids").encode()
            if last and last["sequence"] == row["sequence"]:
                last["n"] += row["n"]
                last["ends"].update(b"," + ids)
            else:
                if last:
                    done.append(closed(last))
                last = {**row, "ends": sha256(ids)}
        if done:
            yield _typed(done)
    if last:
        yield _typed([closed(last)])


def _typed(rows: list[dict]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    kinds = {"path": longs, "words": longs, "above": longs, "above_words": longs, "ends": pa.string(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pydict({name: pa.array([r[name] for r in rows], kinds.get(name, pa.int64())) for name in rows[0]})


def _swept(depth: int, rows: list[dict]) -> list[dict]:
    """Nodes of one container, whose sorted sequences share their first ``depth`` turns."""
    nodes, open_, before = [], [], []
    for row in rows:
        path, words = [ROOT, *row["path"]], [0, *row["words"]]
        shared = next((i for i, (a, b) in enumerate(zip(path, before, strict=False)) if a != b), min(len(path), len(before))) if before else depth
        del open_[shared - depth:]
        for at in range(shared, len(path)):
            nodes.append({"node": path[at], "depth": at, "conv_id": row["conv_id"], "parent_conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                          "saved_tokens": 0, "ends_sha256": _NOBODY, "above": None, "above_words": None, "up": open_[-1] if open_ else None, "words": words[at]})
            open_.append(nodes[-1])
        open_[-1].update(n_convs=row["n"], ends_sha256=row["ends"], conv_id=row["conv_id"])
        before = path
    for node in reversed(nodes):  # children come after their parents
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if up := node["up"]:
            up["n_children"] += 1
            up["conv_id"] = min(up["conv_id"], node["conv_id"])
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                up[total] += node[total]
    nodes[0].update(above=[ROOT, *rows[0]["path"]][:depth], above_words=[0, *rows[0]["words"]][:depth])
    for node in nodes:
        if up := node.pop("up"):
            node["parent_conv_id"] = up["conv_id"]
        del node["words"]
    return nodes


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a partition, one container at a time."""
    key, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["container"] != key:
                yield _typed(_swept(held[0]["depth"], held))
                held = []
            key = row["container"]
            held.append(row)
    if held:
        yield _typed(_swept(held[0]["depth"], held))


def _burst(scratch: Scratch, sequences: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Containers of at most ``most`` sequences, and the sequences that end above them."""
    held, turn = scratch.table(sequences.withColumns({"container": F.lit(ROOT).cast("long"), "depth": F.lit(0).cast("long")}), "held_0"), 0
    settled, ended = [], []
    while True:
        full = held.groupBy("container").agg(F.count(F.lit(1)).alias("size"), F.min("path").alias("low"), F.max("path").alias("high")).where(F.col("size") > most)
        # Paths name whole prefixes, so two paths agree exactly as far as they have elements in common.
        full = scratch.table(full.select("container", F.size(F.array_intersect("low", "high")).alias("shared")), f"full_{turn}")
        settled.append(held.join(full, "container", "left_anti"))
        if full.isEmpty():
            break
        turn += 1
        below = held.join(full, "container").withColumns({"container": F.get("path", F.col("shared")), "depth": F.col("shared").cast("long") + 1}).drop("shared")
        held = scratch.table(below, f"held_{turn}")
        ended.append(held.where("container is null"))
        held = held.where("container is not null")
    union = lambda parts: parts[0] if len(parts) == 1 else union([a.unionByName(b) for a, b in zip(parts[::2], parts[1::2], strict=False)] + parts[len(parts) & ~1:])
    return union(settled), union(ended or [held.limit(0)])


def _heads(scratch: Scratch, tops: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes above all containers, from the containers' top nodes and the sequences that end above them."""
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("string")
    whole = lambda first, rest: F.concat(F.array(F.lit(first).cast("long")), rest)
    parts = tops.select("above", "above_words", "conv_id", "n_convs", "n_leaves", "saved_tokens", none.alias("ends")).union(
        ended.select(whole(ROOT, "path"), whole(0, "words"), "conv_id", "n", zero, zero, "ends"))
    parts = parts.select("*", F.posexplode("above").alias("depth", "node"))
    sums = parts.groupBy("node").agg(
        F.max("depth").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.max(F.when(F.col("depth") == F.size("above") - 1, F.col("ends"))).alias("ends"),
        F.max(F.get("above_words", F.col("depth"))).alias("words"), F.max(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("line"))
    sums = scratch.table(sums.withColumn("own", (F.col("n_convs") - 1) * F.col("words")), "sums")
    own = sums.select(F.explode("line").alias("node"), "own").groupBy("node").agg(F.sum("own").alias("own"))
    parent = sums.where("depth > 0").select(F.get("line", F.col("depth").cast("int") - 1).alias("node"))
    children = parent.union(tops.select(F.element_at("above", -1))).groupBy("node").agg(F.count(F.lit(1)).alias("n_children"))
    heads = sums.drop("own").join(own, "node").join(children, "node")
    return scratch.table(heads.withColumn("saved_tokens", F.col("below") + F.col("own")).withColumn("ends_sha256", F.coalesce("ends", F.lit(_NOBODY))), "heads")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, most: int = 4096) -> DataFrame:
    """One row for each node: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name some
    without turns. ``saved_tokens`` counts the words that need no second computation when
    members share their prefixes; ``ends_sha256`` is the digest of the sorted, comma-joined
    identifiers of the conversations that end at the node. Containers hold ``most`` sequences.
    """
    scratch = Scratch(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.xxhash64(role, text).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["said"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.col("said.id").alias("ids"), F.col("said.words").alias("words"))
    whole = scratch.table(whole.mapInArrow(_with_paths, f"conv_id long, sequence long, {_PATH}"), "conversations")

    pieces = whole.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        _pieces, f"sequence long, conv_id long, n long, ids string, {_PATH}")
    sequences = pieces.repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        _sequences, f"sequence long, conv_id long, n long, {_PATH}, ends string")
    settled, ended = _burst(scratch, sequences, most)

    nodes = settled.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_sweep, _NODES)
    nodes = scratch.table(nodes, "nodes")
    tops = nodes.where(F.size("above") > 0)
    heads = _heads(scratch, tops, ended)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    lower = tops.withColumn("parent", F.element_at("above", -1)).join(above, "parent").withColumn("parent_conv_id", F.col("above_id"))
    upper = heads.withColumn("parent", F.get("line", F.col("depth").cast("int") - 1)).join(above, "parent", "left").withColumn("parent_conv_id", F.col("above_id"))
    inner = nodes.where(F.coalesce(F.size("above"), F.lit(0)) <= 0)
    return inner.select(columns).union(lower.select(columns)).union(upper.select(columns))
