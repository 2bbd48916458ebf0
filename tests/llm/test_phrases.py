"""Phrase mining, against a plain version that counts every phrase by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from martforge.llm.phrases import mine_phrases


def brute_force(rows, least, covered, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k:k + size])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if len(phrase) == 2 and any(100 * b >= covered * a for longer, b in f.items() if len(longer) == 3
                                        and b >= least and phrase in (longer[:2], longer[1:])):
                continue
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows():
    random = np.random.default_rng(3)
    names = ["a", "B", "é", "new", "York", "city", "of", "x-y", "\x01", " ", "日本"]
    rows = []
    for k in range(300):
        words = random.choice(names, random.integers(0, 30), p=[.3, .1, .1, .1, .1, .1, .1, .04, .02, .02, .02])
        text = "".join(w + random.choice([" ", "  ", "\t", ", ", ".", "\n", " ! "], p=[.7, .05, .05, .05, .05, .05, .05])
                       for w in words)
        rows.append((["en", "fr", None, "und"][k % 4], text + ["", " new york city", " NEW York city,"][k % 3]))
    return [*rows, ("en", None), ("en", ""), (None, " ,. "), ("fr", "of " * 4000), ("de", "zu selten"), rows[5], rows[5]]


def test_phrases(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(k, *row, 1) for k, row in enumerate(rows)],
                                      "doc_id long, lang string, text string, n int").repartition(5)
    for least, covered, best in ((10, 50, 2000), (2, 80, 2000), (3, 30, 7)):
        got = mine_phrases(documents, min_count=least, covered_percent=covered, best=best)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, least, covered, best)


def test_scores_are_exact_beyond_64_bits(spark):
    a, whole = 3_000_000_019, 4_000_000_007
    got = spark.range(1).selectExpr(
        f"cast({a}L as decimal(16, 0)) * cast({a}L as decimal(16, 0)) * 1000000"
        f" div (cast({whole}L as decimal(16, 0)) * cast({whole}L as decimal(16, 0))) as score").first()["score"]
    assert got == 1_000_000 * a * a // (whole * whole)


def test_no_words(spark):
    rows = spark.createDataFrame([(None, None), ("en", " .")], "lang string, text string")
    assert mine_phrases(rows).count() == 0
    assert mine_phrases(rows.limit(0)).count() == 0
