"""Near copies: documents whose word-shingle sets have a high Jaccard similarity.

The join walks a forest of signature trees and finds every link.

Roots. Token space is cut into slightly more blocks than two linked sets of a size
class can differ in, so linked sets agree in at least one block, and each set hangs
below one root for each of its blocks' contents. Linked sets then share all roots but
those of the blocks in which they differ. So each set leaves its most frequent roots, as
many as it can while a link still shows in one of the others: what stands in many
unrelated texts joins nobody.

Nodes. Below a root, sets already known to be linked form one node, which holds the
OR of its sets' token bitmaps and their range of sizes. A first pass compares every
set with the smallest of its roots, which puts nearly all copies of a text in one
node. Then pairs of nodes, and after them pairs of their sets, are dropped when
their bitmaps and sizes rule out the overlap needed. Nodes that meet in many trees
are opened once, with all their sets, where that takes fewer comparisons. What
remains is compared exactly, on whole sets.

Defined results: a text of fewer words than a shingle is one shingle; a text without
words, or null, is linked with nothing. Repeated rows are linked through their equal
sets. A null identifier never becomes the smallest of its component. Sets are told
apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.links import components
from reachgrid.llm.scratch import Scratch
from reachgrid.llm.words import NOT_SPACE, mixed, blocks, grams, words_of

#: Bitmaps have so many 64-bit parts.
PARTS = 8
#: Marks of size classes, as all last bits of a root; the highest one marks roots that no set leaves.
CLASSES = 15
#: One more block for so many that linked sets can differ in.
SPARE = 4
#: Stands for all trees in which two nodes meet.
ALL_TREES = 0
#: Different smallest sets that copies of one text are compared with at first.
ORDERS = 8


def size_classes(largest: int) -> list[int]:
    """Smallest size of each class; classes grow by 1.3, more than linked sets can differ in size."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1], starts[-1] * 13 // 10) + 1)
    return starts


def _roots(tokens: np.ndarray, percent: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of one set (sorted tokens) at a least similarity of ``percent``, and how many it may leave.

    A root's last bits name its size class, of which a set has a few; the second array has a
    number for each.
    """
    n = len(tokens)
    own = int(np.searchsorted(starts, n, side="right")) - 1
    found, spare = [], np.zeros(CLASSES + 1, np.uint64)
    marked = lambda roots, c: (roots & ~np.uint64(CLASSES)) | np.uint64(c)
    for c in range(own, int(np.searchsorted(starts, n * 100 // percent, side="right"))):
        differ = (100 - percent) * 2 * int(starts[c + 1] - 1) // (100 + percent)
        if not differ:
            continue
        n_blocks = differ + 2 + differ // SPARE
        block = ((tokens >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        found.append(marked(mixed(np.add.reduceat(tokens, first) + block[first] + np.uint64(c << 32)), c % CLASSES))
        spare[c % CLASSES] = max(len(first) - differ - 1, 0)
        if len(first) <= differ:  # so few tokens that linked sets might agree in empty blocks only
            least = -(-n * percent // 100)
            found.append(marked(mixed(tokens[: n - least + 1] + np.uint64(1)), CLASSES))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64), spare


def _token_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    words = words_of(texts, NOT_SPACE)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        yield np.unique(grams(words.hash[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)


def _set_id(tokens: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(tokens ^ np.uint64(0x5DEECE66D)), keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _with_roots(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, seen = np.array(size_classes(1 << 40)), set()
        for batch in (b for whole in batches for b in blocks(whole, "text", 4 << 20)):
            size, set_id, roots, spare = [], [], [], []
            for tokens in _token_sets(batch.column("text"), width):
                size.append(len(tokens))
                set_id.append(_set_id(tokens) if len(tokens) else None)
                # Equal sets need their roots once in each task, so copies don't multiply.
                new = len(tokens) > 0 and set_id[-1] not in seen
                own, left = _roots(tokens, percent, starts) if new else (tokens[:0], tokens[:0])
                roots.append(own)
                spare.append(left)
                seen.add(set_id[-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_shingles": pa.array(size, pa.int64()),
                "set_id": pa.array(set_id, pa.int64()), "roots": _lists(roots), "spare": _lists(spare)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, roots array<long>, spare array<long>")


def _contents(docs: DataFrame, width: int) -> DataFrame:
    """Tokens, bitmap and size of each set."""
    names = [f"bits{i}" for i in range(PARTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text", 4 << 20)):
            sets = list(_token_sets(batch.column("text"), width))
            maps = np.zeros((len(sets), PARTS * 64), np.uint8)
            for i, tokens in enumerate(sets):
                maps[i, (tokens % np.uint64(PARTS * 64)).astype(np.int64)] = 1
            filled = maps.sum(axis=1, dtype=np.int64)
            longs = np.packbits(maps, axis=1, bitorder="little").view(np.int64).reshape(-1, PARTS)
            size = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_pydict({"set_id": batch.column("set_id"), "size": pa.array(size), "hidden": pa.array(size - filled),
                                              "tokens": _lists(sets)} | {name: pa.array(longs[:, i]) for i, name in enumerate(names)})

    return docs.select("set_id", "text").mapInArrow(
        run, "set_id long, size long, hidden long, tokens array<long>, " + ", ".join(f"{name} long" for name in names))


def _may_link(percent: int) -> Column:
    """Whether the nodes u and v can hold linked sets.

    Two sets share at most as many tokens as their common bits, and the tokens
    hidden behind another token's bit; they need percent / (100 + percent) of both
    sizes.
    """
    common = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"u.bits{i}").bitwiseAND(F.col(f"v.bits{i}"))) for i in range(PARTS)])
    most = F.least(F.col("u.hidden"), F.col("v.hidden")) + common
    return ((100 + percent) * most >= percent * (F.col("u.least") + F.col("v.least"))) & (
        100 * F.col("u.most") >= percent * F.col("v.least")) & (100 * F.col("v.most") >= percent * F.col("u.least"))


def _nodes(leaves: DataFrame) -> DataFrame:
    """Nodes of each tree: their sets' range of sizes and joint bitmap."""
    return leaves.groupBy("tree", "node").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.max("hidden").alias("hidden"), F.min("set_id").alias("set_id"),
        F.count(F.lit(1)).alias("sets"), *[F.bit_or(f"bits{i}").alias(f"bits{i}") for i in range(PARTS)])


def _possible(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps and sizes allow a link; no tokens are moved for the others."""
    leaf = F.struct(F.col("size").alias("least"), F.col("size").alias("most"), "hidden", *[f"bits{i}" for i in range(PARTS)])
    side = lambda key, name: contents.select(F.col("set_id").alias(key), leaf.alias(name))
    return pairs.join(side("a", "u"), "a").join(side("b", "v"), "b").where(_may_link(percent)).select("a", "b")


def _compared(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their whole sets."""
    side = lambda s: contents.select(F.col("set_id").alias(s), F.col("tokens").alias(f"{s}_tokens"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(100 * common >= percent * (F.size("a_tokens") + F.size("b_tokens") - common)).select("a", "b")


def near_copies(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest identifier reachable by links), text_key.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. ``text_key`` is xxhash64 of the
    text, which tells rows with equal identifiers apart.
    """
    scratch = Scratch(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    rows = scratch.table(_with_roots(docs, width, percent), "rows")
    members = scratch.table(rows.select("doc_id", "text_key", "n_shingles", "set_id"), "members")

    # Roots with the same sets below them are one tree. The centre of a root is its smallest set in one of ORDERS orders, so a set meets several centres.
    below, turned = Window.partitionBy("root"), F.xxhash64(F.shiftright("root", 4) % ORDERS)
    # Repeated rows go first: a tree is named by an XOR over its sets, where a set that came twice would vanish.
    frequent = rows.select("set_id", F.explode("roots").alias("root")).repartition("root").distinct().withColumn("sets", F.count(F.lit(1)).over(below))
    frequent = scratch.table(frequent.where("sets > 1").withColumn("mark", F.col("root").bitwiseAND(CLASSES).cast("int")), "frequent")
    most = F.row_number().over(Window.partitionBy("set_id", "mark").orderBy(F.desc("sets"), "root"))
    spare = rows.where(F.size("spare") > 0).groupBy("set_id").agg(F.max("spare").alias("spare"))
    kept = frequent.withColumn("place", most).join(spare, "set_id").where(F.col("place") > F.get("spare", F.col("mark")))
    shared = (kept.select("set_id", "root").withColumn("turned", F.col("set_id").bitwiseXOR(turned))
              .withColumn("first", F.min("turned").over(below)).withColumn("last", F.max("turned").over(below))
              .withColumn("members", F.bit_xor(F.xxhash64("set_id")).over(below)).where("first != last")
              .select(F.col("members").alias("tree"), "set_id", F.col("first").bitwiseXOR(turned).alias("centre")).distinct())
    shared = scratch.table(shared, "shared")
    scratch.drop("rows", "frequent")

    # One text for each set that shares a tree.
    chosen = members.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("doc"))
    chosen = chosen.join(shared.select("set_id").distinct(), "set_id").select("set_id", F.col("doc.doc_id").alias("own_id"), F.col("doc.text_key").alias("own_key"))
    texts = docs.join(chosen, (F.col("text_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    contents = scratch.table(_contents(texts, width), "contents")

    stars = shared.where("set_id != centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = scratch.table(_compared(_possible(stars, contents, percent), contents, percent), "links")
    known = components(scratch, links, "known")

    leaves = shared.select("tree", "set_id").distinct().join(known, F.col("set_id") == F.col("node"), "left").select(
        "tree", "set_id", F.coalesce("root", "set_id").alias("node"))
    tree = Window.partitionBy("tree")
    several = (leaves.withColumn("low", F.min("node").over(tree)).withColumn("high", F.max("node").over(tree))
               .where("low != high").drop("low", "high"))
    leaves = scratch.table(several.join(contents.drop("tokens"), "set_id").withColumnsRenamed({"size": "least"}).withColumn("most", F.col("least")), "leaves")
    scratch.drop("shared")
    sets = scratch.table(leaves.withColumn("tree", F.lit(ALL_TREES).cast("long")).distinct(), "sets")
    nodes, complete = _nodes(leaves), _nodes(sets)
    whole = lambda side: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in nodes.columns])
    meet = (F.col("u.tree") == F.col("v.tree")) & (F.col("u.node") < F.col("v.node"))
    met = nodes.alias("u").join(nodes.alias("v"), meet & _may_link(percent)).select(whole("u").alias("u"), whole("v").alias("v"))
    met = scratch.table(met, "met")
    effort = met.groupBy(F.col("u.node").alias("low"), F.col("v.node").alias("high")).agg(F.sum(F.greatest("u.sets", "v.sets")).alias("effort"))
    often = effort.join(complete.alias("u"), F.col("low") == F.col("u.node")).join(complete.alias("v"), F.col("high") == F.col("v.node"))
    often = scratch.table(often.where(F.col("effort") > F.greatest("u.sets", "v.sets")).select(whole("u").alias("u"), whole("v").alias("v")), "often")
    once = often.select(F.col("u.node").alias("low"), F.col("v.node").alias("high"))
    seldom = met.join(once, (F.col("u.node") == F.col("low")) & (F.col("v.node") == F.col("high")), "left_anti")
    first, second = (F.when(F.col("u.sets") >= F.col("v.sets"), F.col(x)).otherwise(F.col(y)) for x, y in ("uv", "vu"))
    opened = scratch.table(seldom.union(often).select("u.tree", first.alias("u"), second.alias("v")), "opened")
    scratch.drop("met", "often")
    leaves = leaves.union(sets)
    # The larger node is opened first, and its sets are held against the other node as a whole.
    below = opened.where("u.sets > 1").select("tree", F.col("u.node").alias("u_node"), "v").join(
        leaves.withColumnRenamed("tree", "leaf_tree").alias("u"),
        (F.col("tree") == F.col("leaf_tree")) & (F.col("u_node") == F.col("u.node")) & _may_link(percent))
    below = below.select("tree", F.struct("u.*").alias("u"), "v")
    last = below.where("v.sets > 1").select("tree", "u", F.col("v.node").alias("v_node")).join(
        leaves.withColumnRenamed("tree", "leaf_tree").alias("v"),
        (F.col("tree") == F.col("leaf_tree")) & (F.col("v_node") == F.col("v.node")) & _may_link(percent))
    pair = [F.col("u.set_id").alias("a"), F.col("v.set_id").alias("b")]
    pairs = opened.where("u.sets = 1").select(pair).union(below.where("v.sets = 1").select(pair)).union(last.select(pair)).distinct()
    links = links.union(_compared(pairs, contents, percent))

    joined = components(scratch, links, "joined")
    scratch.drop("contents", "links", "leaves", "sets", "opened")
    member = members.join(joined, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("part"))
    smallest = member.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return member.join(smallest, "part", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "text_key")
