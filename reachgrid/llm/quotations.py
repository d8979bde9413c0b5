"""Rebuild conversations from messages that quote each other.

Every message is split into passages with their quote level (the number of leading
">" marks). A quoted passage is looked up, by the hash of its normalised words,
among the passages that earlier messages wrote themselves; the latest of these messages
is its author. The message that most of the passages at the lowest quoted level come from
is the one replied to; passages that only one message wrote decide before greetings,
signatures and the like. Following these links upward gives each message its conversation
and its depth in it, and the quotes are taken out of its text.

A passage is looked up only within ``within`` (a mailbox or forum, say) where such a
column is given. Authors are found in one pass over all passages, sorted by content and
message. The sorted ranges may cut through a passage, and hand its authors on, so one
that stands in a third of all messages is spread over many tasks.

Defined results: null or empty texts have no passages and start a conversation; so do
messages that quote nothing known. Rows with a null identifier are left out, repeated
identifiers count once (smallest text). A message never replies to a later one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch

_MARKS = re.compile(r"(?:> ?)*")


def passages(text: str | None) -> list[tuple[int, str]]:
    """(quote level, passage) in order; a passage ends at a blank line or where the level changes."""
    found: list[tuple[int, list[str]]] = []
    last = -1
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line).group()
        own, level = line[len(marks):].strip(), marks.count(">")
        if not own:
            last = -1
        elif level == last:
            found[-1][1].append(own)
        else:
            found.append((level, [own]))
            last = level
    return [(level, "\n".join(lines)) for level, lines in found]


def _hash(passage: str) -> int:
    words = " ".join(passage.lower().split())
    return int.from_bytes(hashlib.blake2b(words.encode(), digest_size=8).digest(), "little", signed=True)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own_text, parts = [], []
        for text in batch.column("text"):
            found = passages(text.as_py())
            own_text.append("\n\n".join(p for level, p in found if not level))
            parts.append([{"level": level, "hash": _hash(p)} for level, p in found])
        kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())]))
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "within": batch.column("within"), "text": pa.array(own_text, pa.string()), "parts": pa.array(parts, kind)})


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quoted passages with the first and the latest message that wrote them before, as far as this range tells.

    Two more rows tell where the range starts (level -1) and, with its authors, where it ends (level 0).
    """
    part, opening, end = TaskContext.get().partitionId(), None, None

    def rows(key: np.ndarray, ids: np.ndarray, level: np.ndarray, first: np.ndarray, last: np.ndarray, some: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array(np.full(len(key), part, np.int32)), "key": pa.array(key), "id": pa.array(ids), "level": pa.array(level),
            "first": pa.array(first, mask=~some), "author": pa.array(last, mask=~some)})

    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids, level = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id", "level"))
        opening = key[0] if opening is None else opening
        at, own = np.arange(len(key)), np.flatnonzero(level == 0)
        start = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), at, 0))
        latest = np.maximum.accumulate(np.where(level == 0, at, -1))
        some = latest >= start
        last = ids[latest]
        first = ids[np.append(own, 0)[np.searchsorted(own, start)]]
        if end and end[3] and key[0] == end[0]:  # the passage goes on from the batch before
            same = start == 0
            last, first, some = np.where(same & ~some, end[2], last), np.where(same, end[1], first), some | same
        end = key[-1], first[-1], last[-1], some[-1]
        kept = (level > 0) & (some | (key == opening))
        yield rows(key[kept], ids[kept], level[kept], first[kept], last[kept], some[kept])
    if end:
        yield rows(np.array([opening, end[0]]), np.zeros(2, np.int64), np.array([-1, 0], np.int32),
                   np.array([0, end[1]]), np.array([0, end[2]]), np.array([False, end[3]]))


def _authors(scratch: Scratch, parts: DataFrame) -> DataFrame:
    """Quoted passages (id, level) with the latest earlier message that wrote each, and whether no other had."""
    order = ["key", "id", F.desc("level")]  # what a message quotes comes before what it writes
    found = parts.repartitionByRange("key", "id").sortWithinPartitions(*order)
    found = scratch.table(found.mapInArrow(_follow, "part int, key long, id long, level int, first long, author long"), "quoted")
    # Two rows for each range: only the passage it starts with can have authors in ranges before.
    earlier = Window.partitionBy("key").orderBy("part", "level").rowsBetween(Window.unboundedPreceding, -1)
    before = found.where("level <= 0").select("part", "key", "level", F.min("first").over(earlier).alias("before_first"),
                                              F.max("author").over(earlier).alias("before_author")).where("level < 0").drop("level")
    author = F.coalesce("author", "before_author")
    return (found.where("level > 0").join(F.broadcast(before), ["part", "key"], "left").where(author.isNotNull())
            .select("id", "level", author.alias("author"), (F.coalesce("before_first", "first") == author).cast("long").alias("sole")))


def conversations(spark: SparkSession, messages: DataFrame, id_col: str = "message_id", text_col: str = "text", within: str | None = None) -> DataFrame:
    """One row per message: message_id, conversation_id (its first message), parent_id, depth, text without quotes.

    Identifiers are 64-bit integers that grow with time; sort a conversation by depth
    and message_id to read it in reply order.
    """
    scratch = Scratch(spark)
    rows = messages.select(F.col(id_col).cast("long").alias("id"), (F.col(within).cast("string") if within else F.lit(None).cast("string")).alias("within"),
                           F.col(text_col).alias("text")).where("id is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("text", "within")).alias("m")).select("id", "m.within", "m.text")
    rows = scratch.table(rows.mapInArrow(_split, "id long, within string, text string, parts array<struct<level:int,hash:long>>"), "messages")

    parts = rows.select("id", "within", F.explode("parts").alias("p")).select("id", F.xxhash64("within", "p.hash").alias("key"), "p.level")
    votes = _authors(scratch, parts).groupBy("id", "level", "author").agg(F.sum("sole").alias("sole"), F.count(F.lit(1)).alias("count"))
    parents = votes.groupBy("id").agg(F.min_by("author", F.struct("level", -F.col("sole"), -F.col("count"), -F.col("author"))).alias("parent_id"))
    rows = rows.drop("parts").join(parents, "id", "left")

    # Each round doubles how far up a message has looked; those that have found the first message are done.
    links = rows.select("id", F.coalesce("parent_id", "id").alias("up"), F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNull().alias("done"))
    links, turn = scratch.table(links, "links_0"), 0
    while not links.where("not done").isEmpty():
        above = links.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"), F.col("done").alias("found"))
        moved = links.where("not done").drop("done").join(above, "up").select("id", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("found").alias("done"))
        turn += 1
        links = scratch.table(links.where("done").union(moved), f"links_{turn}")
        scratch.drop(f"links_{turn - 1}")
    return rows.join(links, "id").select(F.col("id").alias("message_id"), F.col("up").alias("conversation_id"), "parent_id", "depth", "text")
