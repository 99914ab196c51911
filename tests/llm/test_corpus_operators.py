"""The corpus operators on small texts made up for these tests, against plain brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import (count_tree, credentials, decontaminate, licenses, main_text, mixing, ngram_join, personal_data, quality,
                             spans, spot_signatures, token_files)
from sparkledger.llm.links import components
from sparkledger.llm.wavelet import WaveletMatrix
from sparkledger.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, source string, id long, n int, size string"


def docs(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names clash with those that the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def running_text(seed, n):
    rng = random.Random(seed)
    common = "the of and to in is that for".split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [None, "", " \n\t", "one", "one", "One two", "a" * 50_000, "é 😀 ß", "x " * 3_000]


def jaccard_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), list(ODD)
    for family in range(12):
        base = running_text(family, 90).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    found = ngram_join.near_duplicate_groups(docs(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == jaccard_groups(texts)


def test_near_duplicates_in_blocks_of_bounded_size(spark, monkeypatch):
    passage, rng = running_text(99, 60), random.Random(4)
    texts = [f"{passage} {running_text(1_000 + k // 2, 40)} {rng.random()}" for k in range(160)]
    meet = ngram_join._meet

    def bounded(percent):
        run = meet(percent)

        def check(table):
            assert len(table) <= 80, "a group holds too many documents"
            return run(table)
        return check

    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    monkeypatch.setattr(ngram_join, "PIVOTS", 1)
    monkeypatch.setattr(ngram_join, "_meet", bounded)
    found = ngram_join.near_duplicate_groups(docs(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == jaccard_groups(texts)


def test_count_tree_loses_no_similar_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.choice(base, 52, replace=False), rng.integers(0, 1 << 63, 5, dtype=np.uint64)]) for _ in range(150)]
    points, sizes = np.array([count_tree.counts(s) for s in sets]), np.array([len(s) for s in sets])
    found = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in count_tree.candidate_pairs(points, sizes, np.arange(150), 75)))}
    for i in range(150):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                assert (j, i) in found


def test_components_of_a_chain_and_loops(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(7, 7), (50, 51), (51, 50)], "a long, b long")
    assert {r.id: r.component for r in components(links, "a", "b").collect()} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(0).integers(0, 40, 1_300).astype(np.uint16)
    stored = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert (stored.to_array() == values).all() and [stored[k] for k in range(0, 1_300, 61)] == values[::61].tolist()
    assert stored.count(5) == (values == 5).sum() and stored.count(5, 700) == (values[:700] == 5).sum()
    assert [stored.find(5, k) for k in range(4)] == np.flatnonzero(values == 5)[:4].tolist() and stored.find(63) == -1


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_shards_give_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, rng = Tokenizer.from_file(file), random.Random(2)
    parts = [" ", "  ", "\n", " ", "　", "a", "'s", "12", "é", "😀", "<|endoftext|>", "the", "!!"]
    texts = ODD + ["".join(rng.choices(parts, k=12)) for _ in range(300)]
    start, expected = 0, {}
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.token_digests(docs(spark, texts), file).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_mixture_meets_its_targets(spark):
    texts = ODD + [running_text(k, 5 + k % 40) for k in range(600)]
    rows = mixing.mixture(docs(spark, texts), [3, 1, 2]).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes and all(r.taken <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[k] - target[k]) <= 20 for k in target)
    mixed = mixing.mix(docs(spark, texts), [3, 1, 2])
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_mixture_of_documents_with_clashing_names(spark):
    table = docs(spark, [running_text(k, 9) for k in range(60)]).withColumns({c: F.lit(c) for c in ("_id", "_shard", "shard", "place", "copies", "row", "meta.url")})
    mixed = mixing.mix(table, [3, 1, 2])
    assert mixed.schema == table.schema and mixed.count() > 60 and {r["meta.url"] for r in mixed.collect()} == {"meta.url"}


def test_quality_classifier_on_held_out_documents(spark):
    texts = [running_text(k, 60) if k % 3 else running_text(k, 60).upper().replace(" ", "!! ") for k in range(240)] + ODD
    statistics = quality.document_statistics(docs(spark, texts))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)] + [(121, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in statistics.select("doc_id", quality.fit_quality(statistics, labels).score().alias("score")).collect()}
    assert sum((scores[k] >= 0.5) == (k % 3 > 0) for k in range(120, 240)) >= 118
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    nothing = quality.fit_quality(statistics, labels.where("false"))
    assert {r.s for r in statistics.select(nothing.score().alias("s")).collect()} == {0.5}


def test_benchmark_questions_with_other_values(spark):
    items = spark.createDataFrame([(0, "If Anna buys 12 apples for 3 dollars each and gives 5 apples to Peter, how many apples are left with Anna?"),
                                   (1, None), (2, "too short")], "item_id long, text string")
    lead = running_text(1, 40)
    texts = ODD + [f"{lead} IF ANNA BUYS 12 apples, for 3 dollars each - and gives 5 apples to peter how many apples are left with anna {lead}",
                   f"{lead} If Maria buys 70 apples for 4 euros each and gives 8 apples to Jonas, how many apples are left with Maria?",
                   f"{lead} If Maria buys 70 apples for 4 euros each and gives 8 apples to Jonas, how many apples are left with Jonas?", lead]
    found = {r.doc_id: r for r in decontaminate.benchmark_matches(docs(spark, texts), items, least_share=0.1).collect()}
    assert found[len(ODD)].exact_share > 0.5 and found[len(ODD) + 1].share > 0.5 and found[len(ODD) + 1].exact_share < 0.5
    assert len(ODD) + 3 not in found and len(ODD) + 2 not in found and min(found) >= len(ODD)


def test_benchmark_question_with_a_number_used_twice(spark):
    items = spark.createDataFrame([(0, "If Anna buys 2 apples and 2 pears at the market and eats 2 of them, how many pieces of fruit are left with Anna?")],
                                  "item_id long, text string")
    texts = [f"{running_text(1, 40)} If Maria buys 3 apples and 4 pears at the market and eats 5 of them, how many pieces of fruit are left with Maria?",
             f"{running_text(1, 40)} If Maria buys 3 apples and 4 pears at the market and eats 5 of them, how many pieces of fruit are left with Jonas?"]
    assert [(r.doc_id, r.share) for r in decontaminate.benchmark_matches(docs(spark, texts), items).collect()] == [(0, 1.0)]


def _digest(found):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


def test_secrets_equal_plain_matching(spark):
    # credentials made up from random parts
    rng = random.Random(5)
    parts = ["token", "=", '"', " ", ":", "Password", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdef12", "user=bob ", "https://h.example/x ",
             "Ab3dE5gH7jK9mN1pQ3rS5t ", "é", "\n"]
    texts = ODD + ["".join(rng.choices(parts, k=12)) for _ in range(400)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = {r.doc_id: r for r in credentials.credential_report(docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert rows[i].base_sha256 == _digest(found), t


def test_texts_with_very_many_matches(spark):
    # strings, addresses and numbers made up for this test
    n = 100_000
    secret = " ".join(f"{k:032x}" for k in range(n)) + " login: bob https://db.example/x Ab3dE5gH7jK9mN1pQ3rS5t"
    row = credentials.credential_report(docs(spark, [secret])).first()
    assert row.n_hex == n and row.base_sha256 == _digest([(33 * k, 2, "hex", 33 * k + 32) for k in range(n)])
    assert row.spans.count("linked_") == 2
    parts = [f"a{k}@mail.example" for k in range(n)]
    starts = np.r_[0, np.cumsum([len(p) + 14 for p in parts])].tolist()
    row = personal_data.personal_data_report(docs(spark, [" ".join(f"{p} 672-555-0196" for p in parts)])).first()
    assert row.n_email == n and row.base_sha256 == _digest([(a, 0, "email", a + len(p)) for a, p in zip(starts, parts)])


def test_spans_that_overlap_others(spark):
    rng = random.Random(9)
    rows = [(k % 5, a := rng.randrange(300), a + rng.randint(1, 12), rng.random() < 0.2) for k in range(400)]
    found = spark.createDataFrame(rows, "id long, start int, end int, own boolean").withColumn("meets", spans.meets(F.col("own"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.meets == any(own and i == r.id and a < r.end and r.start < b for i, a, b, own in rows)


def test_weak_secrets_need_company(spark):
    weak = "Ab3dE5gH7jK9mN1pQ3rS5t"  # made up
    texts = [f"{weak} alone", f"login: bob {weak}", f"login: bob at https://db.example/x with {weak}", f"login: bob {'x ' * 400} https://db.example/x {weak}"]
    found = {r.doc_id: [s["kind"] for s in r.linked] for r in credentials.find_credentials(docs(spark, texts)).collect()}
    assert not found[0] and not found[1] and sorted(found[2]) == ["linked_identifier", "linked_secret"] and not found[3]


def test_personal_data_equals_plain_matching(spark):
    # addresses and numbers made up from random parts
    rng = random.Random(6)
    parts = ["a.b", "@", "x@y.z", "-", "+1 ", "(555) ", "1.2.3.4", "999", "4111 1111 1111 1111", "5", "672-555-0196 ", " ", "é", "\n", "%"]
    texts = ODD + ["a@" + "b." * 9_000 + "c", "1" * 30_000] + ["".join(rng.choices(parts, k=10)) for _ in range(400)]
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", t)
                  if all(int(x) <= 255 for x in m[0].split("."))]
        found += [(m.start(), 2, "card", m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t)
                  if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
        found += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 10 <= len(digits(m[0])) <= 15]
        assert rows[i].base_sha256 == _digest(found), t[:200]


def test_local_phone_numbers_are_learned_from_full_ones(spark):
    # numbers made up for this test
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    forms = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"+1 {digits(3)}-555-{digits(4)}", lambda: f"+44 20 {digits(4)} {digits(4)}"]
    texts = [f"{running_text(k, 9)} phone: {forms[k % 3]()} {running_text(k, 5)} order {digits(8 + k % 12)} of" for k in range(300)]
    local = ["672-555-0196", "(672) 555-0196", "020 7946 0958"]
    texts += [f"Please call me, phone: {number} today" for number in local] + ["The phone: 2024-05-17 was the day", "The phone: 17-05-2024 10:30"]
    rows = {r.doc_id: r.loose for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    for k, number in enumerate(local, 300):
        assert [texts[k][s["start"]:s["end"]] for s in rows[k]] == [number]
    assert not any(rows[k] for k in range(300)) and not rows[303] and not rows[304]


def test_few_wrong_candidates_among_many_still_teach_the_trees(spark):
    kind = "case when id < 80000 then 'right' when id < 80040 then 'wrong' else 'loose' end"  # made up for this test
    candidates = spark.range(80_050).selectExpr(
        "id", "1 as start", "9 as end", f"{kind} = 'right' as right", f"{kind} <> 'loose' as known",
        *(f"double({kind} <> 'wrong') as {name}" for name in personal_data.FEATURES))
    assert personal_data._accepted(candidates).count() == 10


def test_fingerprints_of_edited_texts(spark):
    texts = ODD + [running_text(k // 2, 80) for k in range(60)]
    rows = {r.doc_id: r for r in spot_signatures.edit_fingerprints(docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        if t == after:
            assert rows[i].near_next == 1 and rows[i].fingerprint == rows[(i + 1) % len(texts)].fingerprint
    assert 0.2 < np.mean([rows[i].near_edited for i in range(len(ODD) + 1, len(texts), 2)]) < 0.8


def test_signatures_without_common_words_or_with_marks():
    plain, other = (" ".join("".join(random.Random(f"{seed}{k}").choices("bcdfgh", k=6)) for k in range(60)) for seed in "ab")
    half = " ".join(plain.split()[:30] + running_text(2, 30).split())
    own, edited, apart, half = spot_signatures.signatures([plain, plain.replace(plain.split()[5], "changed"), other, half])
    assert spot_signatures.likeness(own, edited) > 0.8 and spot_signatures.likeness(own, apart) == 0 and spot_signatures.likeness(own, half) > 0.2
    text = running_text(3, 80)
    bare, marked = spot_signatures.signatures([text, " ".join(f"\u201c{w}!!" if k % 2 else f"\u00bf{w}###" for k, w in enumerate(text.split()))])
    assert bare.tolist() == marked.tolist()


def test_likeness_of_written_fingerprints(spark):
    texts = ODD + [running_text(1, 4_000), running_text(1, 4_000)[:12_000] + running_text(2, 1_500)]
    rows = {r.doc_id: r for r in spot_signatures.edit_fingerprints(docs(spark, texts)).collect()}
    sets = [spot_signatures.read_fingerprint(rows[k].fingerprint) for k in range(len(texts))]
    assert len(sets[-1]) > 1_000
    assert all(rows[k].near_next == spot_signatures.likeness(sets[k], sets[(k + 1) % len(texts)]) for k in range(len(texts)))


def test_likeness_counts_whole_sets():
    assert spot_signatures.likeness(np.arange(1_000), np.r_[0:500, 1_000:1_500]) == 1 / 3


def test_main_text_of_a_page(spark):
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>Title &amp; more</h1><p><b>First\n  part<br>goes on<p>Short.</p><aside>See also</aside>'
            '<form>Mail <input></form><div class="comments"><p>Nice!</p></div></article><footer>&copy; us')
    assert main_text.main_text(page) == "Title & more\nFirst part goes on\nShort."
    bare = "<div class='menu'><a>A</a></div><div><p>" + "long text " * 20 + "</p><p>" + "more text " * 20 + "</p></div>"
    assert main_text.main_text(bare) == "\n".join([("long text " * 20).strip(), ("more text " * 20).strip()])
    pages = spark.createDataFrame([(1, page, "x", 5), (2, None, None, None), (3, "", "", 1), (4, "<p", "", 1)], "page_id long, html string, text string, id int")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_pages(pages).collect()}
    assert found[1][1] == len(found[1][0]) > 0 and found[2] == found[3] == ("", 0) and len(found) == 4


def test_marked_elements_of_any_kind_are_no_content():
    page = ("<body class='has-sidebar'><article><p>One.<p class='advert'>Buy <b>now</b><p>Two.<ul><li class='share'>Share<li>Point</ul>"
            "<p>Three <span class='ad'>Buy</span>four.</p><p class='cookie-notice'>Cookies</p><ol class='commentlist'><li><p>Nice!</ol>"
            "<p>A <a class='promo'>B</p><p>Last.</p></article></body>")
    assert main_text.main_text(page) == "One.\nTwo.\nPoint\nThree four.\nA\nLast."


def test_short_article_beside_long_text():
    around = "<div>" + "".join(f"<p>{'other text ' * 40}</p>" for _ in range(5)) + "</div>"
    assert main_text.main_text(f"<body>{around}<article><p>Short news.</p></article>{around}</body>") == "Short news."


def test_main_text_beside_teaser_articles():
    body = [("long text " * 30).strip(), "Short.", ("more text " * 30).strip()]
    teasers = "".join(f"<article><h2>Other story {k}</h2><p>A few words on what it tells.</p></article>" for k in range(4))
    story = "<div>" + "".join(f"<p>{t}</p>" for t in body) + "</div>"
    assert main_text.main_text(f"<body>{story}{teasers}</body>") == main_text.main_text(f"<body>{teasers}{story}</body>") == "\n".join(body)
    assert main_text.main_text(f"<body><p>Welcome to this site.</p><article>{story}</article></body>") == "\n".join(body)


def test_licence_statements(spark):
    texts = ODD + [f"{running_text(1, 30)}\nReleased under the MIT License.", "The driver lost the license.", running_text(4, 200),
                   "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3."]
    found = {(r.doc_id - len(ODD), r.paragraph, r.family) for r in licenses.find_licences(docs(spark, texts)).collect()}
    assert found == {(0, 1, "MIT"), (3, 0, "CC BY-NC"), (4, 0, "GPL")}


def test_licences_of_no_listed_family_are_unknown(spark):
    texts = [running_text(1, 60), "This work is licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
             "Released under the ISC License.", "Released under the MIT License.", "The doctor is licensed under the law of the state."]
    families = {k: v for k, v in licenses.FAMILIES.items() if k != "MPL"}
    found = {r.doc_id: r.family for r in licenses.find_licences(docs(spark, texts), families=families).collect()}
    assert found == {1: "unknown", 2: "unknown", 3: "unknown", 4: "MIT"}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    items = spark.createDataFrame([(0, running_text(1, 30))], "item_id long, text string")
    for found in (ngram_join.near_duplicate_groups(none), mixing.mixture(none, [1]), credentials.credential_report(none),
                  personal_data.personal_data_report(none), spot_signatures.edit_fingerprints(none), quality.document_statistics(none),
                  licenses.find_licences(none), decontaminate.benchmark_matches(none, items),
                  decontaminate.benchmark_matches(docs(spark, ODD), items.where("false"))):
        assert found.count() == 0
    if os.environ.get("TOKENIZER_DIR"):
        assert token_files.token_digests(none).count() == 0


def test_shingles_do_not_depend_on_their_neighbours():
    import pyarrow as pa

    texts = ODD + [running_text(1, 50)]
    alone = [next(shingle_sets(pa.array([t], pa.string()))).tolist() for t in texts]
    assert [s.tolist() for s in shingle_sets(pa.array(texts, pa.string()))] == alone
