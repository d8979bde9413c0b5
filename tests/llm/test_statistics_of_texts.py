"""Line frequencies, collocations and the trie of conversations against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reachgrid.llm.collocations import collocations
from reachgrid.llm.conversation_tries import conversation_trie
from reachgrid.llm.line_frequency import Limits, judge_documents

SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words of a small vocabulary with odd white space, symbols and passages that come again."""
    rnd = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n\n", "one", "É é a É é a b \U0001f600\n\U0001f600", "a b c d e f g h " * 2, "a " * 30]
    for _ in range(n):
        words = [rnd.choice("a b c d E e #x $ | f,g h. i".split(" ")) for _ in range(rnd.randint(0, 60))]
        texts.append("".join(w + rnd.choice(["  ", " ", " ", " ", "\n", "\t", "\r\n"]) for w in words) * rnd.choice([1, 1, 1, 2]))
    return texts


def measures(text: str | None) -> tuple:
    words, seen, dup = re.findall(SPACE, text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(SPACE, line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def test_measures_equal_a_plain_version(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r.doc_id: r[1:] for r in judge_documents(spark, docs).select("row.doc_id", "measures.*").collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_lines_shared_by_a_host_are_removed(spark):
    own = [" ".join(chr(97 + i) * (j + 1) for j in range(25)) for i in range(8)]
    menu = "Home About  Contact page 12 of our site with many more words than one would ever expect here at all again and again"
    rows = [(i, "a", f"{own[i]}\n{menu.upper() if i % 2 else menu.replace('12', '7')}", i) for i in range(4)]  # the line leaves enough
    rows += [(4, "a", f"short text\n{menu}", 4), (5, "b", f"short text\n{menu}", 5)]  # the same page on a host where the line is rare
    rows += [(6, None, own[6], 6), (6, None, own[6], 6), (7, "a", None, 7), (8, "a", "too short", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, measures long")
    judged = judge_documents(spark, docs, limits=Limits(line_documents=3)).select("row.doc_id", "removed_words", "base_failed", "kept", "row.measures")
    got = sorted(tuple(r) for r in judged.collect())
    assert got == [(i, 23, False, True, i) for i in range(4)] + [
        (4, 23, False, False, 4), (5, 0, False, True, 5), (6, 0, False, True, 6), (6, 0, False, True, 6), (7, 0, True, False, 7), (8, 0, True, False, 8)]


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, total, out = defaultdict(Counter), Counter(), []
    lower = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(2 * b >= a and p in (q[:2], q[1:]) for q, b in found.items() if len(q) > len(p)):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("seed", "top"), [(2, 2000), (3, 5)])
def test_collocations_equal_a_plain_version(spark, seed, top):
    rows = [(lang, t) for lang in ("en", "de", None) for t in made_up_texts(seed + len(lang or ""))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    got = sorted(tuple(r) for r in collocations(spark, docs, least=3, top=top).collect())
    assert got == plain_collocations(rows, 3, top) and len({r[0] for r in got}) == 3


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    from reachgrid.llm.collocations import _score

    row = spark.sql("select 3000000019L a, 3000000037L l, 3000000077L r").select(_score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * 3000000019**2 // (3000000037 * 3000000077)


def plain_trie(conversations: dict[int, list]) -> list[tuple]:
    members, children = defaultdict(list), Counter()
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:k])].append(c)
    children.update(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for i in range(len(k) + 1):
            leaves[k[:i]] += not children[k]
            saved[k[:i]] += (len(m) - 1) * len(re.findall(SPACE, k[-1][1])) if k else 0
    ends = lambda k: hashlib.sha256(",".join(str(c) for c in members[k] if tuple(conversations[c]) == k).encode()).hexdigest()
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), children[k], leaves[k], saved[k], ends(k)) for k, m in members.items())


@pytest.mark.parametrize("most", [1, 3, 4096])
def test_trie_equals_a_plain_version(spark, most):
    rnd, conversations = random.Random(most), {}
    for c in range(120):  # made-up turns: few different ones, so that openings, whole conversations and long runs are shared
        start = [("user", "same opening words")] * rnd.choice([0, 1, 9])
        conversations[c] = start + [(rnd.choice(["user", ""]), rnd.choice(["", "a b", "c"])) for _ in range(rnd.choice([0, 1, 1, 2, 4]))]
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "of no conversation", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark, turns.repartition(5), ids, most=most).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == plain_trie(conversations)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert judge_documents(spark, docs).count() == collocations(spark, docs).count() == conversation_trie(spark, turns).count() == 0
    alone = conversation_trie(spark, turns, spark.range(1).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r)[:7] for r in alone] == [(0, 0, None, 1, 0, 1, 0)]
