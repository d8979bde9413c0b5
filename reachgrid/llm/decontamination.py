"""Find and remove passages of benchmark items in training texts.

The items' words form a generalised suffix automaton. A document's words run
through it, which gives at every word the longest match that ends there; a match
as long as a window marks the window's words. Words outside the items' vocabulary,
and pairs of words that no item has, end every match, so only stretches without them
are walked; this is found for whole blocks of texts at once.

Items are read in groups of bounded size, one automaton each, and documents pass
through all of them. What one group finds is written before the next one starts, so
tasks hold one automaton at a time and a benchmark of any size fits the executors.

Defined results: a null or empty text has no words and no hits; items without words
occur nowhere; an item of fewer words than a window is one window. Repeated items count
once. Other columns are passed through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch
from reachgrid.llm.words import ALPHANUMERIC, blocks, words_of

#: Bytes of item texts in one automaton, which takes some 170 times as much memory.
GROUP_BYTES = 1 << 20


class SuffixAutomaton:
    """All word sequences of the items, and the items that have each of them."""

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.items: list[list[int]] = [[] for _ in self.next]
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for number, item in enumerate(items):
            state = 0
            for word in item:
                state = above = self.next[state][word]
                while above > 0 and (not self.items[above] or self.items[above][-1] != number):
                    self.items[above].append(number)
                    above = self.link[above]
            if 0 < len(item) < window:
                self.whole[state].append((len(item), number))

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest sequence and ``word``, on its own."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, list[int]]]:
        """(first word, word after the last, items) of every window that occurs in ``words``."""
        state = length = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            above = state
            while above > 0:
                if self.length[self.link[above]] < self.window <= min(length, self.length[above]):
                    yield i - self.window, i, self.items[above]
                for size, number in self.whole[above]:
                    if size <= length:
                        yield i - size, i, [number]
                above = self.link[above]


class BenchmarkIndex:
    """Automaton of a group of items, and what ends a match early."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hash, return_inverse=True)
        items = [numbers[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.item_ids = item_ids
        self.automaton = SuffixAutomaton(items, window)
        self.least = min((min(len(item), window) for item in items if item), default=0)
        self.pairs = np.unique(np.concatenate([self._pairs(np.array(i, np.int64)) for i in items] or [np.zeros(0, np.int64)]))

    def _pairs(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * len(self.vocabulary) + numbers[1:]

    @staticmethod
    def _place(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return at, known[at] == values

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(text, first word, numbers of the words) wherever a window could occur."""
        if not self.least or not len(hashes):
            return
        number, known = self._place(hashes, self.vocabulary)
        if len(self.pairs):
            follows = known[:-1] & known[1:] & self._place(self._pairs(number), self.pairs)[1]
        else:
            follows = np.zeros(len(hashes) - 1, bool)
        edge = first[1:-1]
        follows[edge[(edge > 0) & (edge < len(hashes))] - 1] = False
        start = np.flatnonzero(np.concatenate([[True], ~follows]))
        size = np.diff(np.append(start, len(hashes)))
        for a, n in zip(start[size >= self.least], size[size >= self.least], strict=True):
            if known[a]:
                text = int(np.searchsorted(first, a, side="right")) - 1
                yield text, int(a - first[text]), number[a: a + n].tolist()


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans, in order."""
    found: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if found and a <= found[-1][1]:
            found[-1] = (found[-1][0], max(b, found[-1][1]))
        else:
            found.append((a, b))
    return found


def _groups(items: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """Item ids and texts in groups of about GROUP_BYTES."""
    items = items.distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // GROUP_BYTES + 1
    for group in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == group).collect()
        if rows or n == 1:
            yield [r[0] for r in rows], [r[1] for r in rows]


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row per document: ``row`` (all its columns) and ``found``: n_words, spans of hit words (first, after), items, kept_text.

    A span is a stretch of words covered by windows of ``window`` item words; ``kept_text``
    is the text without its spans, or null where there are none.
    """
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first:long,after:long>>").alias("spans"),
                       F.array().cast("array<string>").alias("items"), F.lit(None).cast("string").alias("kept_text"))
    fields, scratch = rows.schema, Scratch(spark)
    span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
    for group, (item_ids, texts) in enumerate(_groups(items)):
        if group:
            rows = scratch.table(rows, f"group_{group}")
            scratch.drop(f"group_{group - 1}")
        shared = spark.sparkContext.broadcast(BenchmarkIndex(item_ids, texts, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in (b for whole in batches for b in blocks(whole, "text", 4 << 20)):
                words = words_of(batch.column("text"), ALPHANUMERIC)
                spans = {i: [(s["first"], s["after"]) for s in v] for i, v in enumerate(batch.column("spans").to_pylist()) if v}
                found = {i: set(v) for i, v in enumerate(batch.column("items").to_pylist()) if v}
                for text, at, numbers in index.stretches(words.hash, words.first):
                    for a, b, own in index.automaton.matches(numbers):
                        spans.setdefault(text, []).append((at + a, at + b))
                        found.setdefault(text, set()).update(index.item_ids[i] for i in own if index.item_ids[i] is not None)
                n, kept = len(batch), [None] * len(batch)
                for i in spans:
                    spans[i] = _joined(spans[i])
                    data, first = batch.column("text")[i].as_py().encode(), words.first[i]
                    cuts = [0, *(int(x) for a, b in spans[i] for x in (words.start[first + a], words.end[first + b - 1])), len(data)]
                    kept[i] = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), batch.column("text"), pa.array(np.diff(words.first)),
                    pa.array([[{"first": a, "after": b} for a, b in spans.get(i, ())] for i in range(n)], span),
                    pa.array([sorted(found.get(i, ())) for i in range(n)], pa.list_(pa.string())), pa.array(kept, pa.string())],
                    names=["row", "text", "n_words", "spans", "items", "kept_text"])

        rows = rows.mapInArrow(search, fields)
    return rows.select("row", F.struct("n_words", "spans", "items", "kept_text").alias("found"))


def hit_words(found: str = "found"):
    """Number of hit words."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
