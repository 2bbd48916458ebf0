"""The text corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from martforge.llm import (fingerprints, language, leaks, licences, mixing, near_copies, pages,
                           personal, quality, token_files)
from martforge.llm.words import shingle_hashes, text_bytes, word_hashes
from martforge.session import new_work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "a", "one two", "É-é x9", "x" * 5000, "a b " * 3000]
SCHEMA = "doc_id long, text string, source string, size long, id string, label string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in random.integers(0, 5000, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, null ids and sources, a repeated row, and extra columns with the operators' own names."""
    rows = [(i, t, ["s", None][i % 2], 7, "x", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "one two", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_shingles_match_a_plain_split():
    texts = [*ODD, "B a", "a B", "one two three four five six"]
    hashes, first = word_hashes(*text_bytes(pa.array(texts)))
    assert np.diff(first).tolist() == [len(words(t)) for t in texts]
    seen = {}
    for word, value in zip([w for t in texts for w in words(t)], hashes.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    _, at = shingle_hashes(hashes, first)
    assert np.diff(at).tolist() == [max(1, len(words(t)) - 4) if words(t) else 0 for t in texts]


def test_near_copies_match_brute_force(spark, odd, empty):
    texts = [prose(k, 60) for k in range(5)]
    for k in range(12):
        changed = texts[0].split()
        changed[5 * k % 60] = f"new{k}"
        texts.append(" ".join(changed))
    texts += [texts[1], texts[2].upper() + "!", texts[0] + " " + prose(9, 60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_copies.near_copies(rows).collect()}
    for i, own in enumerate(sets):
        others = {frozenset(s) for s in sets if s != own and len(s & own) >= 0.8 * len(s | own)}
        assert got[i].n_links == len(others)
        assert got[i].n_copies == sum(s == own for s in sets)
    assert [got[i].class_id for i in (0, 5, 16, 17, 18, 19)] == [0, 0, 0, 1, 2, 19]
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(rows).collect()) == [0, 1, 2, 3, 4, 19]
    assert near_copies.near_copies(odd).count() == odd.count()
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_without_ids_are_told_apart_by_their_words(spark, odd):
    texts = [prose(k, 40) for k in range(6)]
    rows = [(None, t) for t in texts[:4]] + [(None, texts[0].upper()), (7, texts[1]), (8, texts[4]), (8, texts[5]),
                                             (None, None), (None, ""), (9, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, (r.text or "").lower()) for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (8, texts[4]), (8, texts[5]),
         (None, ""), (None, ""), (9, "")], key=str)
    kept = near_copies.drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD)


def test_dropping_near_copies_reads_the_words_of_each_text_once(spark, capsys):
    texts = ["\n.\u00e9", "\x7f", "_ -\n", "7", "\u65e5\u672c", "a", "\x00", "Z!"]
    rows = spark.createDataFrame([(i, texts[i // 2]) for i in range(2 * len(texts))], "doc_id long, text string")
    kept = near_copies.drop_near_copies(rows)
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in kept.collect()) == [
        i for i in range(2 * len(texts)) if i % 2 == 0 or not words(texts[i // 2])]


def test_passages_match_brute_force(spark, odd, empty):
    items = [(1, prose(1, 30)), (2, "Two words"), (3, None), (4, "..."), (None, prose(4, 12)), (1, prose(5, 10))]
    texts = [items[0][1], "x " + " ".join(items[0][1].split()[4:15]) + " y", "say TWO, words two words",
             items[4][1], prose(1, 9), *ODD]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(rows, table).withColumn("n_hit", leaks.hit_words())
    for r in found.collect():
        w, hit, owners = words(texts[r.doc_id]), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    owners |= own
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(str(o) for o in owners - {None}))
    assert sorted(r.doc_id for r in leaks.drop_leaks(rows, table).collect()) == list(range(4, len(texts)))
    assert leaks.find_leaks(odd, table.limit(0)).count() == odd.count()
    assert leaks.drop_leaks(empty, table).columns == empty.columns


def test_fingerprints_estimate_containment_and_merge(spark, odd):
    whole = prose(3, 4000)
    part = " ".join(whole.split()[:400])
    rows = spark.createDataFrame([(1, whole, part), (2, part, part.upper()), (3, whole, prose(8, 300))],
                                 "doc_id long, text string, other string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_texts(
        rows, ["doc_id"], {"f": "text", "g": "other"}, {"near": ("text", "other")}).collect()}
    assert got[1].near == 1 and got[2].near == 1 and got[2].f == got[2].g and got[3].near < 0.05
    assert fingerprints.merge([got[1].f, got[1].g]) == got[1].f
    assert fingerprints.fingerprint_texts(odd, ["doc_id"], {"f": "text"}).count() == odd.count()


def test_token_files_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_work_dir(spark, "test-tokens")
    token_files.write_token_files(odd, folder, path)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 0, 1, 2, 3, 4, 4, 5, 6, 7]
    start = 0
    for r in got:
        text = "one two" if r.doc_id is None else ODD[r.doc_id] or ""
        assert r.ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += len(r.ids)
    one = token_files.read_token_files(spark, folder, wanted=[5], digests=True).collect()
    assert [(r.doc_id, r.ids_crc32) for r in one] == [
        (5, zlib.crc32(np.array(next(r.ids for r in got if r.doc_id == 5), "<u4").tobytes()))]
    nothing = new_work_dir(spark, "test-no-tokens")
    token_files.write_token_files(empty, nothing, path)
    assert token_files.read_token_files(spark, nothing).count() == 0


def test_mix_meets_targets_and_repeats(spark, odd, empty):
    rows = [(i, prose(i, 20 + i % 7), f"s{i % 4}" if i % 5 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    total = got["size"].sum()
    by = got.merge(docs.select("doc_id", "source").toPandas(), on="doc_id").groupby("source", dropna=False)
    sums = by.agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert abs(sums["target"].sum() - total) < 1 and (sums["target"] <= 3 * sums["size"] + 1e-6).all()
    assert ((sums["taken"] - sums["target"]).abs() < 60).all() and got["taken"].sum() <= total
    assert got.sort_values("doc_id").equals(mixing.mix_sources(docs).toPandas().sort_values("doc_id")) or (
        got.set_index("doc_id")["taken"].sort_index().equals(
            mixing.mix_sources(docs).toPandas().set_index("doc_id")["taken"].sort_index()))
    assert mixing.take_mix(docs).count() == got["copies"].sum()
    assert mixing.mix_sources(odd).count() == odd.count() and mixing.mix_sources(empty).count() == 0
    assert mixing.take_mix(odd).columns == odd.columns


def test_personal_data(spark, odd, empty):
    # Made-up contact data and credentials.
    text = ("Mail a.b@mail.example.org, c@d; 10.0.0.1 and 10.0.0.999. Card 4111 1111 1111 1111, not 4111 1111 1111 "
            "1112. Call +1 (555) 555-0100! token = \"0123456789abcdef0123456789abcdef\"")
    rows = spark.createDataFrame([(1, text), (2, "é😀 x@y.zz"), (3, "a" * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find_personal_data(rows, ["doc_id"]).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in got[1].exact] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0100")]
    assert {tuple(s) for s in got[1].exact} <= {tuple(s) for s in got[1].spans}
    assert [tuple(s) for s in got[2].exact] == [(3, 9, "email")] and got[3].spans == []
    assert personal.find_personal_data(odd, ["doc_id"]).count() == odd.count()
    assert personal.find_personal_data(empty, ["doc_id"]).count() == 0


def test_languages_are_learned(spark, odd, empty):
    sound = {"aa": "la me ti so ra", "bb": "krz wsk prz dny gth"}
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(sound[lang].split(), 12)), lang)
            for i in range(200) for lang in sound]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(docs.filter("doc_id < 100"))
    got = language.identify_languages(docs.filter("doc_id >= 100"), network, ["doc_id", "lang"]).collect()
    assert len(got) == 200 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    names = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, network, ["doc_id"]).collect()}
    assert [names[i] for i in (0, 1, 2)] == ["und"] * 3
    assert language.train_network(docs.limit(0)) is None
    assert language.identify_languages(empty, None, ["doc_id"]).count() == 0


def test_quality_is_learned_and_marginals_match_brute_force(spark, odd, empty):
    scores, moves, chance = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.4]]), {}
    for labels in np.ndindex(2, 2, 2):
        weight = np.dot(labels, scores) + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False))
        chance[labels] = np.exp(weight)
    want = [sum(v for k, v in chance.items() if k[i]) / sum(chance.values()) for i in range(3)]
    got, _ = quality.line_marginals(scores, np.array([0, 3]), moves)
    assert np.allclose(got, want)
    docs = spark.createDataFrame([(i, prose(i, 40) + ".\n" + (prose(i, 30) if i % 2 else "buy!!! " * 30))
                                  for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    field = quality.train_field(docs, labels)
    for r in quality.score_quality(docs, field, ["doc_id"]).collect():
        assert (r.score >= quality.ACCEPTED) == bool(r.doc_id % 2)
    assert quality.score_quality(odd, field, ["doc_id"]).count() == odd.count()
    assert quality.drop_bad_documents(empty, field).columns == empty.columns


def test_page_text(spark):
    # Made-up pages of one host, with a box that all of them share.
    body = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><li>menu</nav>"
            "<div class=x><p>Same on all pages</div><div><h1>Title {0}</h1><p>One &amp; <b>two</b>\n {0}<p>Shared line"
            "</div><div id=comments><p>me too</p></div><footer>f</footer>")
    rows = [(i, f"http://h.example/{i}", body.format(i)) for i in range(12)]
    rows += [(20, "http://h.example/20", "<article><h1>A</h1>x<br>y<p>z</p></article><aside>no</aside>"),
             (21, None, None), (22, None, ""), (23, "u", "<p>&lt;open <i")]
    got = {r.page_id: r.text for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\nOne & two 3\nShared line"
    assert got[20] == "A\nx y\nz" and got[21] == got[22] == "" and got[23].startswith("<open")


def test_text_under_several_headlines_stays(spark):
    # Made-up pages: on a large host, ten share a text; on small ones, all do, in an article's own elements.
    menu, shared = "<div><p>On all pages</div>", "<p>The same report"
    rows = [(i, "http://large.example/", f"{menu}<h1>Title {i}</h1><div>{shared if i < 10 else f'<p>Report {i}'}</div>")
            for i in range(50)]
    for k, (start, end) in enumerate([("<article>", "</article>"), ("<div class=entry-content>", "</div>")]):
        rows += [(100 * (k + 1) + i, f"http://small{k}.example/",
                  f"{start}<h1>Title {i}</h1><div>{shared}</div>{end}" if k == 0 else
                  f"<h1>Title {i}</h1><section>{start}<div>{shared}</div>{end}</section>") for i in range(12)]
    got = {r.page_id: r.text for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == got[103] == got[203] == "Title 3\nThe same report" and got[30] == "Title 30\nReport 30"


def test_licences(spark, odd, empty):
    mit = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + licences.KNOWN["MIT"][0].upper()
    rows = spark.createDataFrame([(1, mit), (2, "Some text.\nlicenced under the Apache License - version 2.0"),
                                  (3, mit + " and more")], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert got[1].licence == "MIT" and got[2].licence is None and got[3].licence is None
    assert got[2].notices == ["Apache-2.0"]
    assert licences.scan_licences(odd).count() == odd.count() and licences.scan_licences(empty).count() == 0


def test_whole_licences_are_known(spark):
    folder = "/usr/share/common-licenses"
    if not os.path.isdir(folder):
        pytest.skip("no licence texts on this machine")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1",
             "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = []
    for file, name in names.items():
        with open(os.path.join(folder, file), encoding="utf-8") as f:
            text = f.read()
        rows += [(name, text), (name, text.split("END OF TERMS AND CONDITIONS")[0])]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert all(r.licence == r.doc_id for r in licences.scan_licences(docs).collect())


@pytest.mark.parametrize("line", [
    "Copyright The Go Authors", "Copyright Jane Doe 2020", "Copyright (c) 2020 Jane Doe", "(c) Jane Doe", "© Jane Doe",
    "copyright jane doe. All rights reserved."])
def test_copyright_lines_are_dropped_whatever_follows(line):
    # Made-up holders.
    for name in ("MIT", "BSD-3-Clause"):
        text = licences.KNOWN[name][0]
        assert licences.digest(f"{line}\n\n{text}") == licences.digest(text)
        assert licences.digest(text.lower().replace(" copyright", "\ncopyright")) == licences.digest(text)


def test_a_large_group_of_like_texts_matches_brute_force(spark):
    """Thousands of different texts, more than a bucket and several blocks, that are alike directly or by chains."""
    rows, base = [], prose(77, 60).split()
    for k in range(5200):
        changed = list(base)
        # Each text has one word of its own at one of 52 places; a few have a second one, far away.
        changed[4 + k % 52] = f"own{k}"
        if k % 100 == 99:
            changed[(30 + k % 52) % 60] = f"more{k}"
        rows.append((k, " ".join(changed)))
    rows += [(6000 + k, prose(k, 60)) for k in range(50)]
    sets = [frozenset(hash(tuple(w[i:i + 5])) for i in range(len(w) - 4)) for w in (t.split() for _, t in rows)]
    shingles = {x: i for i, x in enumerate(sorted(set().union(*sets)))}
    common = {x for x in shingles if x in set(base_shingles(base))}
    has = np.zeros((len(rows), len(common)), np.float32)
    order = {x: i for i, x in enumerate(sorted(common))}
    for i, own in enumerate(sets):
        has[i, [order[x] for x in own & common]] = 1
    # Shingles outside the common ones hold a word of the text's own, so no two texts share them.
    shared, sizes = has @ has.T, np.array([len(s) for s in sets])
    linked = shared >= 0.8 * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    got = {r.doc_id: r for r in near_copies.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert [got[i].n_links for i, _ in rows] == linked.sum(1).tolist()
    classes = {got[i].class_id for i, _ in rows if i < 6000 and linked[i].any()}
    assert classes == {0} and len({r.class_id for r in got.values()}) == 1 + int((~linked.any(1)).sum())


def base_shingles(words):
    return [hash(tuple(words[i:i + 5])) for i in range(len(words) - 4)]


def test_remembered_words_give_the_tokens_of_whole_texts():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    tokenizer, encoder = Tokenizer.from_str(content), token_files.WordEncoder(content)
    random = np.random.default_rng(5)
    parts = ["It's", "WORLD", "x", "é", "É", "e\u0301", "7", "12.5", ".", ",", "...", "!?", "(a)", "'s", "'", " ", "  ", "\n",
             "\t", "\x1c", "\x85", "\xa0", "\u2003", "—", "“", "İ", "ΣΑΣ", "日本", "K\u0327", "I\u0307", "<|", "|>", "😀", "²", "ß",
             "<|endoftext|>", "<|ENDOFTEXT|>", "end.", "$$$", "_", "#"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(6000)] + [None, "", "a" * 3000]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == want


def test_new_words_are_encoded_once_and_a_few_at_a_time(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    asked, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts, *args: asked.append(texts) or ids(texts, *args))
    words = ["".join(chr(97 + k // 26**p % 26) for p in range(4)) for k in range(3000)]
    for end in "", "!", "$$$":
        list(encoder.encode(pa.array([" ".join(word + end for word in words)])))
    assert max(map(len, asked)) <= 500
    assert sorted(word for some in asked for word in some) == sorted([*words, "!", "$$$"])


def test_articles_in_elements_with_telling_names_keep_their_text():
    def text(html):
        return [block for block, _ in pages.parse_page(html)[0]]

    assert text('<div class="layout has-sidebar"><article><p>Body</p></article></div>') == ["Body"]
    assert text('<div class="no-sidebar"><article><p>Body</p></article></div>') == ["Body"]
    assert text('<div class="sidebar-wrap"><article><p>Body</p></article></div><p>x</p>') == ["Body"]
    assert text('<article><h2 class="section-header">Title</h2><p class="share-price">9</p>'
                '<div class="share">Share</div><nav>Menu</nav></article>') == ["Title", "9"]
    assert text('<div class="related"><article>Other</article></div><article>Own</article>') == ["Own"]
    assert text('<aside><article>Other</article></aside><div class="main-menu">M</div><p>Own</p>') == ["Own"]


def test_licence_lines_after_many_blank_lines_take_linear_time():
    import time
    start = time.process_time()
    licences.canonical("copyright" + "\n" * 200_000 + "x")
    assert time.process_time() - start < 2
