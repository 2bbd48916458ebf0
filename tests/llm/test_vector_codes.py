"""Vector codes, against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from martforge.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def brute_force(rows, parts=8, entries=16, rounds=6, size=16):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(
        x is not None and np.isfinite(x) for x in v)]
    ints = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 4096).astype(int)
    cut = ints.reshape(len(ints), parts, -1)
    firsts = {}
    for (i, _), v in sorted(zip(kept, cut.tolist(), strict=True),
                            key=lambda x: (x[0][0] is None, x[0][0] or 0, x[1])):
        firsts.setdefault(i, v)
    books = np.array(list(firsts.values())[:entries]).transpose(1, 0, 2)

    def assign():
        gaps = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        return gaps.argmin(-1), gaps.min(-1).sum(-1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in set(code[:, p].tolist()):
                books[p, e] = cut[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code, error = assign()
    return sorted((str(i), "".join(f"{c:02x}" for c in row), int(e))
                  for (i, _), row, e in zip(kept, code, error, strict=True)), books


def encoded(frame):
    vectors = vector_codes.integer_vectors(frame, ["vec_id", "label"])
    books = vector_codes.train_codebooks(vectors, "vec_id")
    rows = vector_codes.encode_vectors(vectors, ["vec_id"], books).collect()
    return sorted((str(r.vec_id), r.code, r.error) for r in rows), books


def made_up_vectors():
    random = np.random.default_rng(11)
    # Coarse values give many equal distances, and copies give equal vectors.
    rows = [(k, (random.integers(-6, 6, 16) / 4096).tolist()) for k in range(400)]
    rows += [(k, (random.normal(0, 0.2, 16)).tolist()) for k in range(400, 700)]
    rows += [rows[3], (5, rows[9][1]), (None, rows[8][1]), (None, rows[2][1])]
    rows += [(-1, None), (-2, [None] + [0.0] * 15), (-3, [float("nan")] * 16), (-4, [float("inf")] + [1.0] * 15)]
    return [*rows, (-5, []), (-6, [1.0] * 15)]


def test_codes_match_a_full_search(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(i, 1, v, "x") for i, v in rows], SCHEMA).repartition(7)
    got, books = encoded(frame)
    want, expected = brute_force(rows)
    assert books.tolist() == expected.tolist()
    assert got == want


def test_few_or_no_vectors(spark):
    rows = [(3, [0.5] * 16), (None, [0.25] * 16), (3, [0.5] * 16)]
    frame = spark.createDataFrame([(i, None, v, "x") for i, v in rows], SCHEMA)
    assert encoded(frame)[0] == brute_force(rows)[0]
    assert encoded(frame.limit(0))[0] == []
    assert encoded(frame.withColumn("embedding", F.array().cast("array<float>")))[0] == []


def test_search_stops_early_but_finds_the_nearest():
    random = np.random.default_rng(2)
    parts, entries = random.integers(-9, 9, (5000, 3)), random.integers(-9, 9, (16, 3))
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    code, best = vector_codes.nearest_entries(parts, entries)
    assert (code == gaps.argmin(1)).all() and (best == gaps.min(1)).all()


def test_extreme_components_stay_within_bounds(spark):
    frame = spark.createDataFrame([(1, 1, [3e38, -3e38] * 8, "x"), (2, 1, [0.0] * 16, "x")], SCHEMA)
    rows, _ = encoded(frame)
    assert len(rows) == 2 and all(error >= 0 for _, _, error in rows)
