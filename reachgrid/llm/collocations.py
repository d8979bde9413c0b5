"""Collocations: phrases of two and three words that occur together far more often than apart.

Counts are kept as stripes. Each prefix (no word, a word, two words) has a counter of the
words that follow it. Every task sums the stripes of its texts before they are shuffled,
and stripes of one prefix are merged element by element. The merged counters give all that
the scores need: how often a phrase occurs, how often its parts do, and the most frequent
longer phrase around it.

A stripe is cut into blocks by the next word's hash, so the stripe of a very common word is
merged by many tasks. Three-word phrases are counted in a second pass, and only where both of
their pairs are frequent. A bitmap of fixed size tells tasks which pairs may be; where it
errs, a phrase is counted in vain, so results are exact however full it is.

Defined results: a null text has no words, and a null language is ``und``. A-Z count as a-z.
Repeated rows count again. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch
from reachgrid.llm.words import blocks, text_bytes, words_of

#: Phrases don't reach over these characters.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
WORD = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))
#: What a row of counters is about: all words, one word, or a phrase of two or three; or the texts of words.
ALL, ONE, TWO, THREE, TEXTS = range(5)
#: Words whose stripes a task sums before it hands them on.
_HELD_WORDS = 3_000_000
#: Bits of the bitmap of frequent pairs: 16 MB.
_BITS = 27
#: Blocks of a stripe, as bits of the next word's hash.
_BLOCK_BITS = 6
_SCHEMA = "lang string, kind int, prefix long, block int, next array<long>, n array<long>, text array<string>"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of words; ``_pair_column`` is the same for columns."""
    return first ^ (second << np.uint64(1))


def _pair_column(first: str, second: str) -> Column:
    return F.col(first).bitwiseXOR(F.shiftleft(F.col(second), 1))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, Callable[[np.ndarray], list[str]]]]:
    """For each language of each block: word hashes, the numbers of their pieces of text, and a way to read words."""
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        offsets, data = text_bytes(batch.column("text"))
        words = words_of(batch.column("text"), WORD)
        if not len(words.hash):
            continue
        text = np.repeat(np.arange(len(batch)), np.diff(words.first))
        start = offsets[text] + words.start
        piece = np.cumsum(BREAKS[data])[start] + text
        langs = batch.column("lang").dictionary_encode()
        lang_of = langs.indices.to_numpy(zero_copy_only=False)[text]
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(lang_of == code)
            length = (words.end - words.start)[own]

            def read(at: np.ndarray, start=start[own], length=length, data=data) -> list[str]:
                return [data[a: a + n].tobytes().lower().decode() for a, n in zip(start[at], length[at], strict=True)]

            yield lang, words.hash[own], piece[own], read


def _stripes(lang: str, kind: int, prefix: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
    """Occurrences summed into one row for each prefix and block of next words."""
    order = np.lexsort((following, prefix))
    prefix, following = prefix[order], following[order]
    new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])])
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(prefix)))
    prefix, following = prefix[at], following[at]
    block = (following >> np.uint64(64 - _BLOCK_BITS)).astype(np.int32)
    rows = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (block[1:] != block[:-1])]))
    offsets = pa.array(np.append(rows, len(prefix)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.view(np.int64))) for x in (following, n)]
    return _row_batch(lang, kind, prefix[rows].view(np.int64), block[rows], *lists, None)


def _row_batch(lang, kind, prefix, block, following, n, text) -> pa.RecordBatch:
    rows = len(prefix)
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * rows, pa.string()), "kind": pa.array(np.full(rows, kind, np.int32)), "prefix": pa.array(prefix), "block": pa.array(block),
        "next": following, "n": n, "text": pa.nulls(rows, pa.list_(pa.string())) if text is None else text})


class _Held:
    """Occurrences of a task by language and kind, summed whenever there are many."""

    def __init__(self):
        self.parts, self.words = defaultdict(list), 0

    def add(self, lang: str, kind: int, prefix: np.ndarray, following: np.ndarray) -> None:
        self.parts[lang, kind].append((prefix, following))
        self.words += len(prefix)

    def flush(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if self.words >= least:
            for (lang, kind), parts in self.parts.items():
                prefix, following = (np.concatenate(x) for x in zip(*parts, strict=True))
                if len(prefix):
                    yield _stripes(lang, kind, prefix, following)
            self.parts.clear()
            self.words = 0


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all words, and of the words after each word."""
    held, total = _Held(), defaultdict(int)
    for lang, words, piece, _ in _phrases(batches):
        total[lang] += len(words)
        held.add(lang, ONE, np.zeros(len(words), np.uint64), words)
        joined = piece[1:] == piece[:-1]
        held.add(lang, TWO, words[:-1][joined], words[1:][joined])
        yield from held.flush(_HELD_WORDS)
    yield from held.flush()
    one = lambda x: pa.array([[x]], pa.list_(pa.int64()))
    for lang, n in total.items():
        yield _row_batch(lang, ALL, np.zeros(1, np.int64), np.zeros(1, np.int32), one(0), one(n), None)


def _long_phrases(frequent: Callable[[np.ndarray], np.ndarray]):
    """Stripes of the words after each pair, where both pairs may be frequent; and the texts of such pairs' words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Held()
        for lang, words, piece, read in _phrases(batches):
            pair = _pair(words[:-1], words[1:])
            good = (piece[1:] == piece[:-1]) & frequent(pair)
            three = np.flatnonzero(good[:-1] & good[1:])
            held.add(lang, THREE, pair[three], words[three + 2])
            named = np.flatnonzero(np.append(good, False) | np.append(False, good))
            names, first = np.unique(words[named], return_index=True)
            if len(names):
                whole = pa.array([0, len(names)], pa.int32())
                yield _row_batch(lang, TEXTS, np.zeros(1, np.int64), np.zeros(1, np.int32), pa.ListArray.from_arrays(whole, pa.array(names.view(np.int64))),
                                 pa.nulls(1, pa.list_(pa.int64())), pa.ListArray.from_arrays(whole, pa.array(read(named[first]), pa.string())))
            yield from held.flush(_HELD_WORDS)
        yield from held.flush()
    return run


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """Counters merged element by element: lang, kind, prefix, next, n. Phrases seen less than ``least`` times go."""
    dealt = stripes.repartition("lang", "kind", "prefix", "block").select("lang", "kind", "prefix", "block", F.explode(F.arrays_zip("next", "n")).alias("e"))
    merged = dealt.groupBy("lang", "kind", "prefix", "block", "e.next").agg(F.sum("e.n").alias("n"))
    return merged.where((F.col("n") >= least) | (F.col("kind") == ALL)).select("lang", "kind", "prefix", "next", "n")


def _bitmap(spark: SparkSession, pairs: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for pairs that may be frequent, from a bitmap of fixed size that tasks read."""
    place = F.shiftrightunsigned(_pair_column("prefix", "next"), 64 - _BITS)
    parts = pairs.select(F.shiftright(place, 6).alias("part"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int")).alias("bit"))
    parts = parts.groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2 ** 21 rows
    bitmap = np.zeros(1 << (_BITS - 6), np.uint64)
    bitmap[parts["part"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(bitmap)

    def frequent(pair: np.ndarray) -> np.ndarray:
        at = pair >> np.uint64(64 - _BITS)
        return (shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0

    return frequent


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact decimals."""
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (wide(a) * wide(a)), wide(left) * wide(right))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two or three words counts when it occurs at least ``least`` times. It is cut in
    two where its parts, with l and r occurrences, explain it best; the score is a * a / (l * r)
    in millionths, a being the phrase's own occurrences and n all words. Phrases that mostly
    (``inside_percent``) occur inside one longer phrase are left out.
    """
    scratch = Scratch(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    short = scratch.table(_merged(texts.mapInArrow(_short_phrases, _SCHEMA), least), "short_phrases")
    pairs = short.where(F.col("kind") == TWO)
    long = scratch.table(texts.mapInArrow(_long_phrases(_bitmap(spark, pairs)), _SCHEMA), "stripes")
    triples = scratch.table(_merged(long.where(F.col("kind") == THREE), least), "long_phrases")
    names = long.where(F.col("kind") == TEXTS).select(F.explode(F.arrays_zip("next", "text")).alias("e")).groupBy("e.next").agg(F.min("e.text").alias("word"))
    names = scratch.table(names, "names")
    scratch.drop("stripes")

    word = lambda at, n: short.where(F.col("kind") == ONE).select("lang", F.col("next").alias(at), F.col("n").alias(n))
    pair = lambda first, second, n: pairs.select("lang", F.col("prefix").alias(first), F.col("next").alias(second), F.col("n").alias(n))
    three = triples.select("lang", F.col("prefix").alias("pair"), F.col("next").alias("w3"), F.col("n").alias("a"))
    three = three.join(pair("w1", "w2", "f12").withColumn("pair", _pair_column("w1", "w2")), ["lang", "pair"]).drop("pair")
    three = three.join(pair("w2", "w3", "f23"), ["lang", "w2", "w3"])
    around = three.select("lang", "w1", "w2", "a").union(three.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    around = scratch.table(around.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longest")), "around")
    three = three.join(word("w1", "f1"), ["lang", "w1"]).join(word("w3", "f3"), ["lang", "w3"])
    three = three.withColumns({"early": _score("a", "f1", "f23"), "late": _score("a", "f12", "f3")})
    early = F.col("early") <= F.col("late")
    three = three.select("lang", "w1", "w2", "w3", "a", F.when(early, F.col("f1")).otherwise(F.col("f12")).alias("l"),
                         F.when(early, F.col("f23")).otherwise(F.col("f3")).alias("r"), F.least("early", "late").alias("score"))
    two = pair("w1", "w2", "a").join(word("w1", "l"), ["lang", "w1"]).join(word("w2", "r"), ["lang", "w2"]).join(around, ["lang", "w1", "w2"], "left")
    two = two.where(F.col("longest").isNull() | (100 * F.col("longest") < inside_percent * F.col("a")))
    found = two.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", _score("a", "l", "r").alias("score")).union(three)
    for at in ("w1", "w2", "w3"):
        found = found.join(names.select(F.col("next").alias(at), F.col("word").alias(f"{at}_text")), at, "left")
    found = found.withColumns({"phrase": F.concat_ws(" ", "w1_text", "w2_text", "w3_text"), "part": F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(16))})

    # The best of each part first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = short.where(F.col("kind") == ALL).select("lang", F.col("n").alias("total"))
    return found.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
