"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad, given features of the line and its neighbours and the
labels beside it.  A document's quality is the mean of its lines' probabilities of being
good, weighted by their length.  The field is trained on a bounded sample of documents with
a known quality, each of whose lines takes the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import slices, text_bytes, word_hashes

#: Labelled documents that training uses at most.
SAMPLE_DOCUMENTS = 4000
STEPS = 200
#: Documents of at least this quality are kept.
ACCEPTED = 0.3

_SHARES = (1e-9, 0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6, 0.9)
_SIZES = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096)
_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 13, 20)
#: The features of a line and the bounds that cut each into levels.
FEATURES = {"bytes": _SIZES, "words": _SIZES, "word length": _LENGTHS, "capitals": _SHARES,
            "symbols": _SHARES, "doubled symbols": _SHARES, "bars": _SHARES, "digits": _SHARES,
            "repeated words": _SHARES, "stops": _SHARES}
_LEVELS = 16
_OUTSIDE = _LEVELS - 1


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_CAPITALS = _bytes_in(bytes(range(0x41, 0x5B)))
_LETTERS = _CAPITALS | _bytes_in(bytes(range(0x61, 0x7B)))
_DIGITS = _bytes_in(b"0123456789")
_STOPS = _bytes_in(b".,")
_SYMBOLS = ~(_LETTERS | _DIGITS | _STOPS | _bytes_in(bytes(range(0x21)) + bytes(range(0x80, 0x100))))


def line_levels(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's feature levels, each line's bytes, and each text's first line.

    An empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 0x0A)
    order = np.sort(np.r_[2 * breaks + 1, 2 * at[1:]])
    ends, broken = order >> 1, order & 1
    starts = np.r_[0, ends[:-1] + broken[:-1]][:len(ends)]
    first = np.r_[0, np.flatnonzero(broken == 0) + 1]

    def count(inside: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(inside)]
        return (sums[ends] - sums[starts]).astype(np.float64)

    size = (ends - starts).astype(np.float64)
    symbols = _SYMBOLS[data]
    doubled = np.r_[False, symbols[1:] & (data[1:] == data[:-1])][:len(data)]
    hashes, _ = word_hashes(data, at)
    inside = np.r_[False, _is_word(data)]
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    begins = np.union1d(begins, at[:-1][np.r_[_is_word(data), False][at[:-1]]]) if len(data) else begins
    line = np.searchsorted(begins, np.r_[starts, len(data)])
    again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)])]
    words = np.searchsorted(begins, ends) - line[:-1]
    repeated = again[np.maximum(line[:-1] + words, line[:-1])] - again[np.minimum(line[:-1] + 1, len(hashes))]
    some, some_words = np.maximum(size, 1), np.maximum(words, 1)
    measured = [size, words, size / some_words, count(_CAPITALS[data]) / np.maximum(count(_LETTERS[data]), 1),
                count(symbols) / some, count(doubled) / some, count(data == 0x7C) / some_words,
                count(_DIGITS[data]) / some, np.maximum(repeated, 0) / some_words,
                count(_STOPS[data]) / some_words]
    levels = np.stack([np.searchsorted(bounds, m, "right") for bounds, m in
                       zip(FEATURES.values(), measured, strict=True)], axis=1)
    return levels.astype(np.uint8), size, first


def _is_word(data: np.ndarray) -> np.ndarray:
    return _LETTERS[data] | _DIGITS[data] | (data >= 0x80)


def with_neighbours(levels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's feature numbers: its own levels and those of the lines before and after."""
    n, count = levels.shape
    out = np.full((n, 3 * count), _OUTSIDE, np.int64)
    out[:, :count] = levels
    out[1:, count:2 * count] = levels[:-1]
    out[:-1, 2 * count:] = levels[1:]
    out[first[:-1], count:2 * count] = _OUTSIDE
    out[first[1:] - 1, 2 * count:] = _OUTSIDE
    return out + np.arange(3 * count) * _LEVELS


def line_marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    scores: each line's log-odds of being good by its features; moves: the 2x2 log-weights of a
    label after another.  Returns each line's probability of being good, and how often
    each label is expected after each.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    factor = np.exp(moves)
    own = np.exp(np.stack([-scores, scores], 1).clip(-60, 60) / 2)
    ahead, behind = np.zeros_like(own), np.ones_like(own)
    expected = np.zeros((2, 2))
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    for t in range(longest):
        i = starts[:active[t]] + t
        ahead[i] = own[i] * (ahead[i - 1] @ factor if t else 1)
        ahead[i] /= ahead[i].sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        i = starts[:active[t]] + t
        later = own[i] * behind[i]
        pair = ahead[i - 1][:, :, None] * factor * later[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = later @ factor.T
        behind[i - 1] = back / back.sum(axis=1, keepdims=True)
    good = ahead * behind
    return good[:, 1] / good.sum(axis=1), expected


class LineField:
    """The conditional random field: a weight for each feature level, and for each label after another."""

    def __init__(self):
        self.weights = np.zeros(3 * len(FEATURES) * _LEVELS)
        self.moves = np.zeros((2, 2))

    def train(self, texts: list[tuple[int, np.ndarray]], steps: int = STEPS, decay: float = 1e-5) -> None:
        """Fit to (label, line levels) of each text by gradient ascent on the labels' likelihood."""
        first = np.r_[0, np.cumsum([len(levels) for _, levels in texts])]
        numbers = np.ascontiguousarray(
            with_neighbours(np.concatenate([levels for _, levels in texts]), first).T)
        truth = np.repeat([label for label, _ in texts], np.diff(first)).astype(np.float64)
        seen = np.zeros((2, 2))
        for label in (0, 1):
            seen[label, label] = sum(len(levels) - 1 for own, levels in texts if own == label)
        state = np.r_[self.weights, self.moves.ravel()]
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, steps + 1):
            good, expected = line_marginals(sum(self.weights[n] for n in numbers), first, self.moves)
            slope = sum(np.bincount(n, truth - good, len(self.weights)) for n in numbers)
            slope = np.r_[slope, (seen - expected).ravel()] / len(truth) - decay * state
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            state += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights, self.moves = state[:-4], state[-4:].reshape(2, 2)

    def score(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each text's quality, 0 to 1."""
        levels, size, first = line_levels(data, at)
        good, _ = line_marginals(self.weights[with_neighbours(levels, first)].sum(axis=1), first, self.moves)
        return np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1])


def train_field(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> LineField:
    """Train on at most SAMPLE_DOCUMENTS of the labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored.  Without labelled documents, every text scores 1/2.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    share = SAMPLE_DOCUMENTS / max(1, known.count())
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).orderBy(
        F.xxhash64("id"), "id", "label").limit(SAMPLE_DOCUMENTS)
    # At most SAMPLE_DOCUMENTS small rows, so sending them to every task is safe.
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            levels, _, first = line_levels(*text_bytes(batch.column("text")))
            parts = [levels[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"), pa.array(parts, pa.binary())],
                ["id", "label", "levels"])

    rows = sorted(texts.mapInArrow(run, "id string, label int, levels binary").collect())
    field = LineField()
    if rows:
        field.train([(r["label"], np.frombuffer(r["levels"], np.uint8).reshape(-1, len(FEATURES)))
                     for r in rows])
    return field


def score_quality(documents: DataFrame, field: LineField, keep: list[str | Column],
                  text: str = "text") -> DataFrame:
    """The `keep` columns and the score (0 to 1) of every whole text.

    Null reads as the empty text, which is scored as one empty line.  Repeated rows each
    give a row; other columns are ignored.
    """
    kept = documents.select(*keep, F.col(text).alias("_text"))
    columns = kept.columns[:-1]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            scores = field.score(*text_bytes(batch.column("_text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores)],
                                             [*columns, "score"])

    return kept.mapInArrow(run, schema + ", score double")


def drop_bad_documents(documents: DataFrame, field: LineField, text: str = "text",
                       least: float = ACCEPTED) -> DataFrame:
    """The documents, with all their columns, whose quality is at least `least`."""
    scored = score_quality(documents, field, [F.struct(*(documents[f"`{c}`"] for c in documents.columns))
                                              .alias("row")], text)
    return scored.filter(F.col("score") >= least).select("row.*")
