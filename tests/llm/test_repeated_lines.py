"""Removal of repeated lines, against a plain version on small made-up documents."""

from __future__ import annotations

from collections import Counter

from martforge.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(texts, least, min_length=1):
    texts = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in texts for k in {key(line) for line in lines})
    kept = [[x for x in lines if len(key(x)) < min_length or seen[key(x)] < least] for lines in texts]
    return [("\n".join(k), len(a), len(a) - len(k)) for k, a in zip(kept, texts, strict=True)]


def made_up_texts():
    texts = [f"Home | About\nbody {k} É\n  HOME | about\t\n\nbody {k} É\nshared by {k % 4}" for k in range(12)]
    texts += [None, "", "\n", "home | about", "Home | About\r\nlast", " home | about", "\x0bHome | About\n"]
    texts += ["x\n" * 3000 + "\n".join(f"line {k}" for k in range(3000))]
    return texts + ["one text\nin five rows"] * 5 + ["ÉCOLE\nécole"] * 2


def test_lines_of_many_documents_go(spark):
    texts = made_up_texts()
    # Extra columns carry the names of the results; ids repeat or are missing.
    rows = [(None if k % 5 == 0 else k // 2, t, "x", k) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, row long")
    for least, min_length in ((3, 1), (5, 1), (5, 0), (5, 13)):
        got = drop_repeated_lines(documents, min_documents=least, min_length=min_length)
        assert got.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
        got = [(r.text, r.n_lines, r.n_dropped) for r in got.orderBy("row").collect()]
        assert got == brute_force(texts, least, min_length)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
