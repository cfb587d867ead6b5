"""Vector searches, url rules, mixing, packing and toxicity on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.inner_products import top_inner_products
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.link_trust import host_ranks, judge_urls
from tidemark.llm.nearest_lists import nearest_neighbours
from tidemark.llm.sequence_packing import pack_documents, pack_pieces
from tidemark.llm.source_mixing import mix_sources
from tidemark.llm.toxicity import train_toxicity


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = (rng.integers(-200, 200, (400, 20)) * rng.integers(1, 4, (400, 1))).tolist()
    rows[7], rows[8], rows[9] = rows[6], [5, 5], [0] * 20  # ties, a short and a zero vector
    data = [(i, v) for i, v in enumerate(rows)] + [(400, None), (401, [1, None])]
    got = defaultdict(list)
    vectors = spark.createDataFrame(data, "vec_id long, vector array<long>")
    for r in top_inner_products(vectors, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    full = np.array([v + [0] * (20 - len(v)) for v in rows])
    for q in range(0, 400, 10):
        scores = full @ full[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, scores[i]) for i in best]
    assert len(got) == 40


def test_neighbours_are_found_and_measured_exactly(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(2000, 16))
    rows[1000:1600] = rows[0]  # many copies of one vector
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 2000, 50):
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        best = sorted((i for i in range(2000) if i != q), key=lambda i: (distance[i], i))[:10]
        assert all(abs(score - distance[i]) < 1e-12 for i, score in got[q])
        hits += len({i for i, _ in got[q]} & set(best))
    assert hits >= 0.9 * 40 * 10


def test_url_rules_and_spreading_trust(spark):
    link = '<a href="{}">x</a>'
    pages = [(1, "http://good.org/a", link.format("https://friend.net/x")), (2, "http://Bad.com/de/1", ""),
             (3, "http://accomplice.net", link.format("//bad.com/de/2")), (4, "https://friend.net/y?q", None),
             (5, "https://lone.net#top", "<a href='/own'>x</a>"), (6, None, None), (7, "no host", "")]
    rules = [("allow", "org/"), ("block", "com/de/"), ("allow", "bad.com/de/ok")]
    judged = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert judged == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("accomplice.net", "", None, "block"), 4: ("friend.net", "/y", None, "allow"),
        5: ("lone.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_trust_equals_settled_page_rank(spark):
    """Against a dense solution, on a made-up graph with a chain longer than any few steps reach."""
    rng = random.Random(9)
    chain = [(f"h{i}", f"h{i + 1}") for i in range(25)]
    links = chain + [(f"h{rng.randrange(40)}", f"h{rng.randrange(40)}") for _ in range(30)]
    links = sorted({(a, b) for a, b in links if a != b})
    hosts = sorted({h for link in links for h in link} | {"h0", "h25", "alone"})
    seeds = [(h, float(h == "h3"), float(h == "h25") * 2) for h in hosts]
    forward, backward = np.zeros((2, len(hosts), len(hosts)))
    out = defaultdict(int)
    into = defaultdict(int)
    for a, b in links:
        out[a] += 1
        into[b] += 1
    rows = [(a, b, 1 / out[a], 1 / into[b]) for a, b in links]
    for a, b, share, back in rows:
        forward[hosts.index(b), hosts.index(a)] = share
        backward[hosts.index(a), hosts.index(b)] = back
    want = [np.linalg.solve(np.eye(len(hosts)) - 0.85 * m, 0.15 * np.array([float(h == seed) for h in hosts]))
            for m, seed in ((forward, "h3"), (backward, "h25"))]
    got = {r["host"]: (r["trust"], r["distrust"]) for r in host_ranks(
        spark.createDataFrame(seeds, "host string, trusted double, blocked double"),
        spark.createDataFrame(rows, "source string, target string, forward double, backward double")).collect()}
    for i, host in enumerate(hosts):
        assert abs(got[host][0] - want[0][i]) < 1e-6 and abs(got[host][1] - want[1][i]) < 1e-6
        assert (got[host][1] > 0) == (want[1][i] > 1e-15)


def test_insults_that_begin_like_harmless_words_are_found(spark):
    rng = random.Random(7)  # made-up words; only the whole word tells the insult apart
    plain = ["blorgen", "blorgine", "blorgante", "blorgeni", "sit", "amet"]
    rows = [(i, " ".join([*rng.choices(plain, k=50), *(["blorgend"] * 2 if i % 6 == 0 else [])]), int(i % 6 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = train_toxicity(table, table.where("doc_id % 5 != 0").select("doc_id", "toxic")).score(table)
    assert found.where("doc_id % 5 = 0 AND (score >= 0.3) != (toxic = 1)").isEmpty()


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, source, rng.randint(0, 400)) for i, source in enumerate(["a"] * 900 + ["b"] * 80 + [None] * 300 + ["d"])]
    rows += [rows[3], (None, "a", 50)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words int"), F.col("words")).cache()
    assert mixed.count() == len(rows)
    assert mixed.where("copies < 0 or copies > 3").isEmpty()
    sources = mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                          F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    total = sum(s["size"] for s in sources)
    assert abs(sum(s["target"] for s in sources) - total) < 1e-6 * total
    for s in sources:
        assert s["target"] <= 3 * s["size"] + 1e-6
        assert abs(s["taken"] - s["target"]) <= 0.01 * s["target"] + 1 or s["source"] == "d"  # one document can't be split


def test_pieces_fill_sequences(spark):
    rng = random.Random(2)
    lengths = [min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(3000)]
    rows = [(i, 0, n) for i, n in enumerate(lengths)]
    packed = defaultdict(list)
    for r in pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 100).collect():
        packed[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in packed.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert sum(len(p) for p in packed.values()) == 3000
    assert len(packed) <= 1.01 * sum(lengths) / 100 + 1


def test_documents_are_cut_only_when_too_long(spark):
    rows = [(1, None), (2, "word " * 50), (3, "x"), (3, "x")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(), 16).collect()
    own = sorted((r["piece"], r["start"], r["length"]) for r in pieces if r["doc_id"] == 2)
    assert own[0][2] <= 16 and {n for _, _, n in own[1:]} == {16}
    assert [r["length"] for r in pieces if r["doc_id"] == 1] == [1]
    assert len([r for r in pieces if r["doc_id"] == 3]) == 2
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(), 16).count() == 0


def test_toxicity_is_learned_and_calibrated(spark):
    rng = random.Random(6)  # made-up insults in made-up prose
    plain = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit") for b in ("em", "um", "or", "amet", "ing")]
    rows = []
    for i in range(600):
        own = [rng.choice(plain) for _ in range(60)]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                own[rng.randrange(60)] = rng.choice(["blorgface", "bl0rgface", "snarfling"])
        rows.append((i, " ".join(own), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table, table.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    assert "snarf" in {stem[:5] for stem in model.lexicon}
    scored = model.score(table.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None)], "doc_id long, text string")))
    held = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(held) == 601 and 0 <= held[-1] < 0.3
    right = sum((held[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 3 == 0)
    assert right >= 0.97 * 200
    assert train_toxicity(table, table.where("toxic = 0")).score(table).where("score != 0").isEmpty()
