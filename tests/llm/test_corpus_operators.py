"""Corpus operators against brute-force versions and exact round trips, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from reachgrid.llm import (decontamination, exact_copies, host_reputation, license_scan, packing, quotations, similar_texts,
                           token_files, toxicity, warc)

DOCS = "doc_id long, text string, row string, PIECE int"  # the last two clash with names used inside


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], DOCS)


def _words(n, seed, vocabulary=500):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " ", "a", "a", "A  a\n\ta", "é" * 300, "<|endoftext|> x", "a b. c,\nd", "日本 語"]


def _reference_ids(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_exact_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "HOT_ROWS", 5)  # spread the copies of "hot text"
    texts = ODD + ["hot text"] * 40 + ["hot  text", "other"]
    rows = exact_copies.copy_groups(spark, _docs(spark, texts)).collect()
    same = lambda text: re.sub("[\x20\x09-\x0d]+", " ", text or "")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(same(text), []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[same(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (own[0], len(own), r.doc_id == own[0])
        assert r.text_sha256 == hashlib.sha256(same(texts[r.doc_id]).encode()).hexdigest()
    kept = exact_copies.without_copies(spark, _docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "PIECE"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in groups.values())


def test_exact_copies_with_a_long_run_of_white_space(spark):
    docs = _docs(spark, ["a b c", "a" + " " * 300 + "b c", "\n" * 400 + "a b c", " a b c"])
    rows = exact_copies.copy_groups(spark, docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 2, True), 3: (2, 2, False)}
    assert sorted(r.doc_id for r in exact_copies.without_copies(spark, docs).collect()) == [0, 2]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    pick, texts = random.Random(5), list(ODD)
    for seed in range(12):
        base = _words(pick.choice([3, 7, 12, 30, 90, 250]), seed)
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(base) // 40 + 1)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = similar_texts.near_copies(spark, _docs(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_benchmark_passages(spark):
    items = [" ".join(_words(30, 1)), "short item", None, " ".join(_words(12, 2))]
    clean = " ".join(_words(40, 3, 9_999))
    texts = [*ODD, clean, f"{clean} {items[0]}. {clean}", f"A short item {clean}", items[3], " ".join(_words(30, 1)[:9])]
    found = decontamination.find_passages(spark, _docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    rows = {r.row.doc_id: r.found for r in found.collect()}
    n = len(ODD)
    assert [rows[i]["items"] for i in range(n + 1)] == [[]] * (n + 1)
    assert rows[n + 1]["items"] == ["0"] and [tuple(s) for s in rows[n + 1].spans] == [(40, 70)]
    assert rows[n + 1].kept_text == f"{clean} . {clean}"
    assert rows[n + 2]["items"] == ["1"] and [tuple(s) for s in rows[n + 2].spans] == [(1, 3)]
    assert rows[n + 3]["items"] == ["3"] and rows[n + 3].kept_text == "" and rows[n + 4]["items"] == []


def test_automaton_equals_search_of_all_windows():
    pick = random.Random(3)
    for _ in range(200):
        items = [[pick.randrange(3) for _ in range(pick.randrange(9))] for _ in range(4)]
        text = [pick.randrange(3) for _ in range(25)]
        want = {(i, i + n, k) for k, item in enumerate(items) if item for n in [min(4, len(item))]
                for i in range(len(text) - n + 1) if any(item[j:j + n] == text[i:i + n] for j in range(len(item) - n + 1))}
        got = {(a, b, k) for a, b, own in decontamination.SuffixAutomaton(items, 4).matches(text) for k in own}
        assert got == want


def test_license_spans(spark):
    notice = dict(license_scan.NOTICES[::-1])["mit"]
    texts = [*ODD, "The MIT License; mit license", "general public general public license", notice.replace("charge", "any charge")]
    rows = {r.doc_id: r for r in license_scan.license_spans(spark, _docs(spark, texts)).collect()}
    n = len(ODD)
    assert len(rows) == len(texts) and all(not rows[i].spans for i in range(n))
    assert [(s.first, s.label) for s in rows[n].spans] == [(1, "mit"), (3, "mit")]
    assert [(s.first, s.label) for s in rows[n + 1].spans] == [(2, "gpl")]
    assert [s.label for s in rows[n + 2].spans] == ["mit"]


def test_packing_places_every_id_once(spark):
    texts = [*ODD, *(" ".join(_words(n, n)) for n in (5, 40, 41, 300, 2000))]
    pieces = packing.pack_documents(spark, _docs(spark, texts), capacity=256)
    rows = pieces.collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.array([*_reference_ids(text), 2], "<u4")
        assert b"".join(r.ids for r in own) == ids.tobytes() and [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 256 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    for s in packing.sequences(pieces).collect():
        own = sorted((r for r in rows if r.sequence_id == s.sequence_id), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and s.length <= 256
        assert s.ids == b"".join(r.ids for r in own)


def test_plan_replaces_the_smallest_piece_by_two():
    # 60 leaves 40: the longest that fits is 30, but 21 and 19 fill the gap.
    plan = packing.plan_sequences({60: 1, 30: 1, 21: 1, 19: 1}, 100)
    assert {n for n, _, sequence, _ in plan.tolist() if sequence == 0} == {60, 21, 19}


def test_token_files_round_trip(spark, tmp_path):
    texts = [*ODD, " ".join(_words(60_000, 9))]
    token_files.write_token_files(_docs(spark, texts), str(tmp_path / "ids"))
    start = 0
    for r, text in zip(sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect()), texts, strict=True):
        ids = np.array([*_reference_ids(text), 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    assert (token_files.unpack_ids(token_files.pack_ids(ids, bits), bits, len(ids)) == ids).all()


def test_warc_round_trip_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = "p" * 150
    pages = [None, "", "é", inner, f"x{inner}{inner}y", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", big, big, "small", "small", "line\r\n\r\n"]
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    read = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    brief = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w"), with_payload=False).collect()}
    assert len(read) == len(brief) == len(pages)
    for i, _, page in rows:
        data = (page or "").encode()
        assert read[i].payload == (None if i == 7 else page or "") and read[i].url == rows[i][1]
        for r in (read[i], brief[i]):
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 6) if i == 7 else ("response", None))


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: "vile" words mark the toxic ones.
    texts = [" ".join(_words(30, i) + ["vile" + "xyz"[i % 3]] * (i % 4 == 0) + ["vilest"] * (i % 8 == 0)) for i in range(400)]
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (9_999, 1)], "doc_id long, toxic int")
    scored = toxicity.with_severity(spark, docs, toxicity.train(docs, labels)).select("row.doc_id", "severity").collect()
    held_out = [(r.severity >= toxicity.TOXIC) == (r.doc_id % 4 == 0) for r in scored if 200 <= r.doc_id < 400]
    assert len(scored) == len(texts) + len(ODD) and np.mean(held_out) > 0.97
    assert all(r.severity < toxicity.TOXIC for r in scored if r.doc_id >= 400)


def test_severity_does_not_depend_on_the_sample(spark, monkeypatch):
    # Made-up texts: a tenth is toxic; 70% of these and 6% of the others hold "vile".
    vile = lambda i: i // 10 % 10 < 7 if i % 10 == 0 else i % 20 == 1
    docs = _docs(spark, [" ".join(_words(3, i, 20) + ["vile"] * vile(i)) for i in range(3_000)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(3_000)], "doc_id long, toxic int")
    probes, found = _docs(spark, ["vile", "other"]), []
    for most in (3_000, 300):  # all labels, and as many of each class
        monkeypatch.setattr(toxicity, "SAMPLE", most)
        rows = toxicity.with_severity(spark, probes, toxicity.train(docs, labels)).select("row.doc_id", "severity").collect()
        found.append([r.severity for r in sorted(rows)])
    assert np.abs(np.subtract(*found)).max() < 0.15, found


def test_host_reputation(spark):
    rules = (("good.example", "/", "allow"), ("bad.example", "/x", "block"))
    urls = ["http://A.bad.example/x/1?q"] * 30 + ["http://b.good.example/#t"] * 30 + ["http://a.bad.example/y", "http://c.bad.example", "//no", None, "http://b.good.example"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in host_reputation.judge_urls(spark, pages, rules).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a.bad.example", "/x/1", "bad.example/x", "block")
    assert rows[60].rule is None and rows[60].verdict == "block"  # judged by its host
    assert rows[61].verdict == "block"  # an unlabelled host, judged by its domain
    assert (rows[62].host, rows[63].host, rows[64].path, rows[64].verdict) == ("", "", "", "allow")


def test_quotations(spark):
    # Made-up messages that quote one another.
    rows = [(1, "Shall we meet?"), (2, "Yes.\n\n> Shall  we meet?"), (3, "Where?\n\n> Yes.\n>\n> > shall we\n> > meet?"),
            (4, "Other topic"), (5, None), (6, "> never written\nHm"), (7, "> Shall we meet?\nNo.")]
    found = quotations.conversations(spark, spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in found} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (6, None, 0), 7: (1, 1, 1)}
    assert {r.message_id: r.text for r in found}[3] == "Where?"


@pytest.mark.parametrize("ranges", [1, 40])
def test_quotations_of_repeated_passages(spark, ranges):
    # Made-up messages: many conversations in which "Yes." is written and quoted.
    rows = []
    for i in range(0, 300, 3):
        rows += [(i, f"Question {i}?"), (i + 1, f"Yes.\n\n> Question {i}?"), (i + 2, f"Fine {i}.\n\n> Yes.")]
    rows += [(900, "Hello,\n\nthe plan\n\nRegards\n\nAnn"), (901, "Hello,\n\nnews\n\nRegards\n\nAnn"), (902, "Good.\n\n> Hello,\n>\n> the plan\n>\n> Regards\n>\n> Ann")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = quotations.conversations(spark, spark.createDataFrame(rows, "message_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {i: (i - i % 3, i - 1 if i % 3 else None, i % 3) for i in range(300)} | {900: (900, None, 0), 901: (901, None, 0), 902: (900, 900, 1)}
    assert {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in found} == want


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (exact_copies.copy_groups(spark, docs), exact_copies.without_copies(spark, docs), similar_texts.near_copies(spark, docs),
                   decontamination.find_passages(spark, docs, items), license_scan.license_spans(spark, docs), packing.pack_documents(spark, docs),
                   toxicity.with_severity(spark, docs, toxicity.train(docs, labels)), host_reputation.judge_urls(spark, pages),
                   quotations.conversations(spark, docs, "doc_id")):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [60, 75, 85])
def test_near_copies_at_any_similarity_equal_brute_force(spark, percent):
    rnd, texts = random.Random(percent), [None, "", "a b", "a b"]
    for n in (5, 12, 40, 150, 400):
        for family in range(4):  # made-up texts: one original and versions with more and more words changed
            words = _words(n, 100 * n + family)
            notice = _words(12, 7)  # stands in all texts, so some of its shingles are everywhere
            for changed in (0, 0.01, 0.03, 0.06, 0.1, 0.15):
                version = [f"x{rnd.random()}" if rnd.random() < changed / 2 else w for w in words]
                texts.append(" ".join(notice + version + _words(int(n * rnd.choice([0, 0, changed])), family)))
    sets = [frozenset(tuple(w[i: i + 4]) for i in range(max(len(w) - 3, 1))) if (w := (t or "").split()) else frozenset() for t in texts]
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    links = 0
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links += 1
                low, high = sorted((top(i), top(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.near_copies(spark, _docs(spark, texts), 4, percent).collect()}
    assert got == {i: (len(s), top(i)) for i, s in enumerate(sets)} and links > 100


def test_any_column_names_pass_through(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "one two three", 5), (2, None, None)], "doc_id long, text string, n int").select(
        "doc_id", "text", F.col("n").alias("my col"), F.lit(1).alias("a.b, c"), F.array(F.lit("x")).alias("found"), F.lit(2).alias("severity"))
    model = toxicity.fit_severity([], np.zeros(0, bool))
    items = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    for found in (toxicity.with_severity(spark, docs, model), decontamination.find_passages(spark, docs, items)):
        assert sorted(found.select("row.*").collect()) == sorted(docs.collect())
        assert found.select("row.*").columns == docs.columns


def test_the_larger_of_two_labels_counts(spark):
    texts = [f"kind words {i}" for i in range(20)] + [f"vile words {i}" for i in range(20)]
    labels = [(i, int(i >= 20)) for i in range(40)]
    labels = [(i, 0) for i in range(20, 40)] + labels + [(i, None) for i in range(40)]
    model = toxicity.train(_docs(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.with_severity(spark, _docs(spark, texts), model).collect()
    assert all((r.severity >= toxicity.TOXIC) == (r.row.doc_id >= 20) for r in scored)


def test_benchmark_in_several_groups(spark, monkeypatch):
    items = [(f"i{i}", " ".join(_words(14, i))) for i in range(12)]
    items += [items[0]] * 5 + [("same text", items[0][1])]
    texts = [f"so {items[i][1]} it {items[i + 1][1]} ends" for i in range(11)] + ODD
    find = lambda: sorted((r.row.doc_id, r.found) for r in decontamination.find_passages(
        spark, _docs(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect())
    whole = find()
    assert whole[0][1]["items"] == ["i0", "i1", "same text"]
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 300)
    assert find() == whole


def test_license_spans_are_verified(spark):
    notice = dict((label, text) for label, text in license_scan.NOTICES if label in ("apache", "gpl"))
    words = notice["apache"].split()
    texts = ["the license " * 7, "the license " * 500, " ".join(words[:6] + ["really"] + words[6:]), " ".join(words[12:] + words[:12]),
             "the license " * 7 + notice["apache"], notice["gpl"]]
    rows = license_scan.license_spans(spark, _docs(spark, texts), license_scan.NOTICES).collect()
    labels = {r.doc_id: {s.label for s in r.spans} for r in rows}
    assert labels == {0: set(), 1: set(), 2: {"apache"}, 3: set(), 4: {"apache"}, 5: {"gpl"}}


def test_token_files_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    for number in (99_999, 100_000):
        token_files.write_token_files(_docs(spark, ["one two"]).selectExpr(f"{number} as doc_id", "text").coalesce(1), str(tmp_path / str(number)))
        written, = (f for f in (tmp_path / str(number)).glob("part-*") if f.stat().st_size)
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / written.name.replace("part-00000", f"part-{number}")).write_bytes(written.read_bytes())
    rows = token_files.read_token_files(spark, str(tmp_path / "all")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [99_999, 100_000]
    assert [r.start for r in rows] == [0, rows[0].n_tokens]


def test_packing_splits_frequent_lengths_further(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUPS", 1)
    monkeypatch.setattr(packing, "GROUP_PIECES", 3)
    texts = ODD + ["same length"] * 50 + [" ".join(_words(40, 1))] * 3
    pieces = packing.pack_documents(spark, _docs(spark, texts), capacity=16).collect()
    assert sum(p.length for p in pieces) == sum(len(_reference_ids(t)) + 1 for t in texts)
    used = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (a, at, n), (b, after, _) in zip(used, used[1:]):
        assert after == (at + n if a == b else 0)
    assert max(at + n for _, at, n in used) <= 16
