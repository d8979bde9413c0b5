"""Pack documents into as few training sequences as possible (best-two-fit).

A sequence is filled greedily, always with the longest piece that fits. Then its
shortest piece is replaced by two pieces that fill the gap more tightly, where two
such pieces are left. Pieces of equal length are interchangeable, so the packing is
worked out once on the number of pieces of each length, at most ``capacity``
numbers however large the corpus is; each composition of a sequence comes with
the number of sequences that have it. Spark then numbers the pieces of each length
and looks up their places.

Defined results: a null or empty text is a document of the end id alone. Only
documents longer than a sequence are cut; all their pieces but the first are full.
Repeated rows are packed as often as they occur. Only the identifier and the text
are read, so other columns may have any name.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch
from reachgrid.llm.token_ids import text_encoder, tokenizer_path
from reachgrid.llm.words import blocks

#: The pieces of one length are numbered in so many groups, which may be in different tasks,
#: and in one more for every GROUP_PIECES of them.
GROUPS, GROUP_PIECES = 256, 1 << 16


def _one_sequence(left: dict[int, int], lengths: list[int], capacity: int) -> list[int]:
    """Lengths of the pieces of the next sequence, given how many pieces of each length are left."""
    used: dict[int, int] = {}
    free = lambda n: left[n] - used.get(n, 0)

    def longest(room: int, most: int) -> int | None:
        at = bisect_right(lengths, min(room, most)) - 1
        while at >= 0 and free(lengths[at]) <= 0:
            at -= 1
        return lengths[at] if at >= 0 else None

    chosen, gap = [], capacity
    while gap and (n := longest(gap, capacity)):
        chosen.append(n)
        used[n] = used.get(n, 0) + 1
        gap -= n
    if gap and len(chosen):
        last = chosen[-1]
        used[last] -= 1
        best = (last,)
        for first in lengths[:bisect_right(lengths, gap + last - 1)]:
            if free(first) > 0:
                used[first] = used.get(first, 0) + 1
                second = longest(gap + last - first, first)
                used[first] -= 1
                if second and first + second > sum(best):
                    best = (first, second)
                    if first + second == gap + last:
                        break
        chosen[-1:] = best
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of (length, first, sequence, offset): the pieces of that length numbered
    from ``first`` up to the next row's go to ``sequence`` and those after it, all
    at ``offset``. Sorted by length and first.
    """
    left, given, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while lengths := sorted(n for n, c in left.items() if c > 0):
        while True:
            chosen = _one_sequence(left, lengths, capacity)
            need = {n: chosen.count(n) for n in chosen}
            times, offset = min(left[n] // k for n, k in need.items()), 0
            for n in chosen:
                places.append((n, given[n], sequence, offset))
                given[n] += times
                offset += n
            sequence += times
            for n, k in need.items():
                left[n] -= k * times
            if any(left[n] == 0 for n in need):
                break
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def _pieces(docs: DataFrame, path: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in (b for whole in batches for b in blocks(whole, "text", 2 << 20)):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                own = encoder(text.as_py()) + end
                total, at = len(own) // 4, 0
                size = total % capacity or capacity
                while at < total:
                    part = own[4 * at: 4 * (at + size)]
                    row.append(i)
                    piece.append(len(piece) - first if at else 0)
                    if not at:
                        first = len(piece) - 1
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(part))
                    ids.append(part)
                    at, size = at + size, capacity
            columns = {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    return docs.mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Place every document's ids, each followed by ``end_id``, in sequences of at most ``capacity`` ids.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset and, unless ``with_ids`` is off, ids (little-endian unsigned 32-bit).
    ``tokenizer`` is a tokenizer file; by default one in TOKENIZER_DIR.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    written = Scratch(spark).table(_pieces(docs, tokenizer_path(tokenizer), end_id, capacity, with_ids), "pieces")

    totals = np.zeros(capacity + 1, np.int64)
    for length, n in written.groupBy("length").count().collect():
        totals[length] = n
    groups = GROUPS + totals // GROUP_PIECES
    # Groups are numbered through all lengths, and so are pieces: those of shorter lengths and earlier groups come first.
    first_group = np.cumsum(groups) - groups
    of_length = lambda values: F.get(F.lit(values.tolist()), F.col("length").cast("int"))
    part = of_length(first_group) + F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), of_length(groups))
    pieces = written.withColumn("part", part)
    counts = np.zeros(groups.sum(), np.int64)
    for group, n in pieces.groupBy("part").count().collect():
        counts[group] = n
    before = np.cumsum(counts) - counts
    plan = plan_sequences({n: int(c) for n, c in enumerate(totals) if c}, capacity)
    first = (np.cumsum(totals) - totals)[plan[:, 0]] + plan[:, 1]
    shared = spark.sparkContext.broadcast((before, first, plan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, first, plan = shared.value
        for batch in batches:
            part, number = (batch.column(c).to_numpy() for c in ("part", "number"))
            rank = before[part] + number - 1
            at = np.searchsorted(first, rank, side="right") - 1
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("part", "number")}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(plan[at, 2] + rank - first[at]), "offset": pa.array(plan[at, 3])})

    order = Window.partitionBy("part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """Put packed pieces together: sequence_id, doc_ids (in order), length and ids of each sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
