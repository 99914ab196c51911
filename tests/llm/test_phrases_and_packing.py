"""Collocations, shared openings and packing on small rows made up for these tests, against plain brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkledger.llm import collocations, packing, prefix_trie, sketch
from sparkledger.llm.sketch import Sketch

DOCS = "doc_id long, text string, lang string, id long, n int, w1 string, edge string"
TURNS = "conv_id long, turn long, role string, text string, depth int, a string, owner string"


def documents(spark, texts, langs=("en", "de", None, "und")):
    """Documents with columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 1, 2, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)


def plain_collocations(rows, at_least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= at_least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= found[q]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000000 * found[p] ** 2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, r, words[lang], -s) for i, (s, a, p, left, r) in enumerate(sorted(ranked)[:top])}
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "é", "x", "ab", "cd", "New", "York", "City"]
    texts = [None, "", " \t", "...", "a", "a b c d e f g h a b c d e f g h", "x x x x x x x x x", "tab\tand  spaces.\x0bnext"] * 3
    texts += ["".join(rng.choice(vocabulary) + rng.choice(["  ", " ", "\t", ", ", "\n"]) for _ in range(60)) for _ in range(40)]
    texts += ["to be or not to be that is the question " * 4, "in case of fire use the stairs"] * 6
    df = documents(spark, texts)
    for at_least, top in ((3, 50), (10, 2000)):
        got = {tuple(r) for r in collocations.collocations(df, at_least, top).collect()}
        assert got == plain_collocations([(r.text, r.lang) for r in df.collect()], at_least, top)


def test_languages_that_come_in_another_order_later_keep_their_own_counts(spark):
    texts = ["new york is here", "new york is far", "der zug nach york", "new york"] * 30
    rows = [(t, lang) for k, t in enumerate(texts) for lang in (("en", "de", None) if k < 60 else ("fr", None, "de", "en"))]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string").coalesce(1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = {tuple(r) for r in collocations.collocations(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == plain_collocations(rows, 10, 2000)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(documents(spark, ["x"]).where("false")).count() == 0


def test_nodes_hold_their_frequent_edges(spark):
    df = documents(spark, ["new york city"] * 40 + ["new york times"] * 3, ["en"])
    graph = {(r.w1, r.w2, r.n, tuple(tuple(e) for e in r.edges)) for r in collocations.phrase_graph(df).collect()}
    assert graph == {("new", "york", 43, (("city", 40),)), ("york", "city", 40, ()), ("york", None, 3, ()), ("city", None, 40, ()), ("times", None, 3, ())}


def test_paths_join_edges_that_follow_each_other(spark):
    graph = spark.createDataFrame([("en", *w.split(), 7) for w in ("a b c", "b c d", "c d e", "p q r", "q r p", "r p q")], "lang string, w1 string, w2 string, w3 string, n long")
    nodes = graph.select("lang", "w1", "w2", "n")
    paths = {(" ".join(r.words), r.n) for r in collocations.compact_paths(graph, nodes).collect()}
    assert paths == {("a b c d e", 7), ("p q r", 7), ("q r p", 7), ("r p q", 7)}  # the last three stand on a circle


def plain_tree(rows, ids):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns.get(c, []))] for c in {*ids, *turns}}
    members, children = defaultdict(list), Counter()
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    ends = {(min(m), len(p)): sorted(c for c in m if len(talks[c]) == len(p)) for p, m in members.items()}
    return nodes, {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in ends.items() if v}


@pytest.mark.parametrize("most_cells", [1 << 26, 1 << 16])
def test_openings_equal_brute_force(spark, most_cells):
    rng, rows = random.Random(8), []  # chat turns made up for the test
    for c in range(300):
        for turn in range(rng.randint(1, 6)):
            rows.append((c * 7, turn or None, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "", None, f"é{rng.randint(0, 30)}"])))
    rows += [(5000 + c, t, "user", f"copy {t}") for c in range(200) for t in range(3)]
    turns = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], TURNS).repartition(4)
    ids = spark.createDataFrame([(9001,), (9002,), (0,)], "conv_id long")
    nodes, endings = prefix_trie.prefix_trie(turns, ids, most_cells)
    want, digests = plain_tree(rows, [9001, 9002, 0])
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(want, key=str)
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.ending_digests(endings).collect()} == digests
    assert prefix_trie.prefix_trie(turns.where("false"))[0].count() == 0


@pytest.mark.parametrize("values", [1000, 1_000_000])
def test_a_sketch_never_calls_a_repeated_value_rare(spark, values):
    def hashes(batch):
        yield (batch.column("id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),)

    table = spark.range(200_000).selectExpr("id % 150000 as id")  # the first 50,000 occur twice
    often = Sketch(table, hashes, 1, 2, values).often((np.arange(150_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15),))
    assert often[:50_000].all()
    assert values == 1000 or often[50_000:].mean() < 0.5


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer file")
@pytest.mark.parametrize("window", [64, 1024])
def test_packing_keeps_every_token(spark, window):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [None, "", "one", "one", "é 😀", "word " * 5000] + [" ".join(rng.choices(["a", "the", "Étion", "x\n"], k=rng.randint(1, 400))) for _ in range(300)]
    pieces = packing.pack(documents(spark, texts), TOKENIZER, window).cache()
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), defaultdict(bytes)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for r in rows:
        assert r.start == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4 > 0
        ids[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    places, lengths = defaultdict(int), []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id]
        places[r.sequence_id] += r.length
    lengths = sorted(places.values())
    short = [n for n in lengths if n < window]
    assert max(lengths) == window and len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    assert joined == dict(places)
    assert packing.pack(documents(spark, texts).where("false"), TOKENIZER, window).count() == 0


def test_solved_repeats_use_up_a_histogram():
    histogram = np.zeros(65, np.int64)
    histogram[[10, 20, 24, 30, 34, 40, 44]] = [300, 300, 200, 100, 300, 200, 100]
    ways = packing.fillings(np.flatnonzero(histogram), 64)
    assert ((ways[:, :3] * ways[:, 3:]).sum(1) == 64).all()
    repeats = packing.solve_repeats(ways, histogram)
    used = np.bincount(ways[:, :3].ravel(), (ways[:, 3:] * repeats[:, None]).ravel(), minlength=65)
    assert (repeats >= 0).all() and np.abs(used - histogram)[1:].sum() < histogram.sum()


def test_a_sketch_with_few_counts_is_packed_to_less_than_half_a_bit_a_cell():
    rng = np.random.default_rng(3)
    counts = np.where(rng.random(1 << 16) < 0.06, rng.integers(1, 3, 1 << 16), 0).astype(np.uint8)
    packed = sketch._pack(counts)
    assert (sketch._unpack(*packed) == counts).all()
    assert sum(map(len, packed)) < len(counts) / 16
